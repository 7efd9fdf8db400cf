"""End-to-end jobs over a folder of tables: ``batch`` for batch jobs and
``streams`` for Structured Streaming jobs.  Each job takes (spark, folder)."""
