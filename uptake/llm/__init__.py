"""Preparation of text corpora for language-model training: filters, deduplication, scoring and encoding."""
