"""Operators over DataFrames and catalog tables: writers, checks, versions, changes."""
