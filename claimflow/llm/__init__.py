"""Operators that prepare large text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames, and a thin
query of ``(spark, data_dir)`` that applies it to the corpus tables. ``tokens`` turns
Arrow text columns into arrays of word hashes, which several operators share.
"""
