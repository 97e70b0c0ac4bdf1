"""Operators: page extraction, reshaping, reconciliation, quality and progress."""
