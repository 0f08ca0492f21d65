"""Prepare text corpora for language model training: filtering, deduplicating, tokenizing, packing and archiving.

Nothing else in the library imports this package.
"""
