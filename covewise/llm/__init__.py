"""Preparing text corpora for language-model training: quality, duplicates, leaks, packing, sharding and storage."""
