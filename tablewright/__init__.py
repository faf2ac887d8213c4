"""Turn wide, delimited and semi-structured files into clean keyed tables, and analyze them."""

__version__ = "0.1.0"
