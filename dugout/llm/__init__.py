"""Operators for preparing language-model training data: archives, filters, deduplication, mixing and token files."""
