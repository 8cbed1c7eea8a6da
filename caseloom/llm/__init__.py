"""Preparing text corpora for language models: scoring, filtering, de-duplication, packing."""
