"""Substring deduplication: remove passages that occur earlier in the corpus."""
