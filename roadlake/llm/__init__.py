"""Preparation of text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies the operators to a folder of tables. Nothing else in the
library imports this package.
"""
