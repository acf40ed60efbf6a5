"""Preparing text corpora for language-model training: scoring, cleaning, de-duplication, packing and search."""
