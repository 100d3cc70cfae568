"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, the
small per-text helpers it runs inside tasks, and the report that applies it to
the tables of a data folder.
"""
