"""Corpus preparation for language-model training: formatting, filtering, deduplication, packing."""
