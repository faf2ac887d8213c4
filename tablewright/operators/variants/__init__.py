"""Variant calls (VCF): parsing, type inference, lookup, and scoring by damage predictors."""
