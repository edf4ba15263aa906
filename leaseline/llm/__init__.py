"""Operators that prepare text for language-model training: deduplication, filtering, tokens and search."""
