"""Structured Streaming jobs. Each resumes from its output folder without data loss or duplicates."""
