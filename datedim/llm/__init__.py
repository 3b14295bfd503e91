"""Operators for preparing large text corpora: tokenizing, deduplicating, classifying, packing."""
