"""Structured Streaming jobs for incoming files and shape updates."""
