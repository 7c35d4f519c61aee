"""Preparing text for language-model training: tokenizing, deduplication, filters, search and packing."""
