"""Preparation of text corpora for language models: filtering, deduplication, packing and scoring."""
