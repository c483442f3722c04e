"""ledgerline: bank ledger and staffing data jobs on Spark.

Reports, integrity checks, table changes, transfer and payroll processing,
statement-log replay and streaming jobs, each a function from DataFrames to
DataFrames with a ``*_job(spark, root)`` form that reads a folder of tables.
"""
