"""Batch ETL, data-quality checks and reporting on Spark: sources, column functions, operators, jobs and streams."""
