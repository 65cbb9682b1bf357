"""Composed jobs.  Each ``*_job(spark, root)`` reads the raw tables under ``root`` and
returns the job's result as a DataFrame."""
