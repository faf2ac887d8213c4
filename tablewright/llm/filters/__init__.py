"""Classifiers that decide which documents to keep."""
