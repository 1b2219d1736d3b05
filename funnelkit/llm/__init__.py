"""Preparing text corpora for model training: cleaning, de-duplication, mixing, packing."""
