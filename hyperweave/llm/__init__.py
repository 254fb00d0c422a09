"""Corpus preparation: deduplication, language, mixing, packing and token files."""
