"""DataFrame transformations.

Top-level modules are domain-agnostic. The subpackages build on them.
"""
