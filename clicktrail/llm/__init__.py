"""Operators that prepare text corpora for training language models: scoring, cleaning,
deduplication, mixing and tokenising of whole document tables."""
