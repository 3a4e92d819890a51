"""Preparation of text corpora for training language models: archives, filters, near duplicates, mixing."""
