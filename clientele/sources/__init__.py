"""Readers and writers: input tables, stored tables, CSV, JSON lines and workbooks."""
