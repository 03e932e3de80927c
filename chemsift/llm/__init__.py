"""Operators for preparing text corpora, each a function over DataFrames."""
