"""Gradebook operators: clean raw points and string cells, impute scores, and compute grades."""
