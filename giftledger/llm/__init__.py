"""Operators that clean and prepare text corpora for language-model training.

Each module holds one operator with its own general interface (DataFrame in,
DataFrame out); ``jobs`` applies them, with production parameters, to whole
tables in a folder of Parquet files.
"""
