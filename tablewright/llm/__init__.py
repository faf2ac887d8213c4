"""Operators that prepare text corpora for training language models. See README.md in this package.

They take DataFrames with fixed column names (``doc_id``, ``text``) and never read other columns.
An operator that adds columns overwrites existing ones of the same name and preserves the rest.
"""
