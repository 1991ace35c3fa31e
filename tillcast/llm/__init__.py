"""Preparing text corpora for training language models.

Operators take DataFrames with their own column names as parameters and
return DataFrames; ``jobs`` applies them to the stored tables. Nothing
outside this package imports it.
"""
