"""Preparing training text for language models: filtering, deduplication, scans, search and packing."""
