"""tallyspark: retail sales analytics as Spark jobs.

The package cleans landed sales sheets, loads and validates a star schema,
evaluates business measures under filter contexts, computes dashboard panels
and profiles tables. Every job is a DataFrame plan that Spark distributes;
nothing whole passes through the driver.

Layout:
    functions/  column expressions (date parsing, calendar attributes, rounding)
    sources/    table readers, the workbook decoder, CSV export, the star store
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      one function per job, each taking (spark, tables_dir)
    streaming/  incremental ingest of landed sheet files
"""

__version__ = "0.1.0"
