"""Ready-made queries over a warehouse folder.

Each function takes a SparkSession and the folder holding the tables (one Parquet file
or folder per table, named after it) and returns a DataFrame. Parameters default to
the values of the standard reports; every function here is a thin composition of the
operators in `fxloom.operators` and the readers in `fxloom.sources`.
"""
