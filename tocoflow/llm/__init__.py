"""Preparation of text corpora for training: quality, duplicates, secrets, mixing, tokens, search."""
