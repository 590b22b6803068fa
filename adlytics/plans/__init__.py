"""Reports and jobs built from the operators.

Each report has two forms: a function over DataFrames, and a function
``<name>_at(spark, root, ...)`` that reads the datasets stored as
``<root>/<dataset>.parquet`` and runs it.
"""
