"""Counting, encoding and packing tokens."""
