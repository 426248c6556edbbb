"""Operators that prepare text for training language models: deduplication, filtering, mixing, archives."""
