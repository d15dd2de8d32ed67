"""Corpus preparation for language-model training: scans, scoring, dedup, packing."""
