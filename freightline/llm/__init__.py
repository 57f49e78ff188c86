"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes and returns DataFrames.  A module holds one operator and
the job that applies it to a folder of Parquet tables.  No other part of the
library imports this package.
"""
