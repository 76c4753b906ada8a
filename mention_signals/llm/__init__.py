"""Preparing text corpora for language-model training: search, deduplication, scoring,
packing and token counting over tables of documents and embeddings.

Nothing else in the library imports this subpackage.
"""
