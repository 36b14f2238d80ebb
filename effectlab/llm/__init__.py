"""Preparing text corpora for language-model training: filters, near copies, leaks, packing, archives."""
