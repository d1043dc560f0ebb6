"""Column expressions. They run in the JVM and never start a job."""
