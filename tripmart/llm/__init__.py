"""Operators that prepare text corpora for language-model training, each a function from DataFrames to a DataFrame."""
