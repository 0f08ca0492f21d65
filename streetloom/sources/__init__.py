"""Readers and writers for feeds, layers and stored tables."""
