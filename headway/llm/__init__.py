"""Preparing text corpora for language-model training: dedup, filtering, search, packing and sharding."""
