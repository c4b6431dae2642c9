"""Operators that prepare text for training language models, and one query for each.

Each module holds an operator that takes DataFrames and parameters, and a
query function of ``(spark, data_dir)`` that applies it to a whole table.
"""
