"""Operators for preparing text corpora as training data. Each module holds one operator, whose
functions take and return DataFrames, and a job that applies it to the landed tables."""
