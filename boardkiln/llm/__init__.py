"""Preparing text and vectors for model training: filters, near-duplicates, tokenizing."""
