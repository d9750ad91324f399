"""Preparation of training text: deduplication, filtering, packing and file formats.

Every operator takes and returns DataFrames. Python code runs inside Spark tasks on Arrow
batches; Spark partitions, shuffles and stages the rows. Nothing outside this package
imports it.
"""
