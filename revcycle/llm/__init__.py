"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame,
and `queries` applies them to the tables of a folder.
"""
