"""Preparation of language-model training text: filtering, deduplication, extraction, search and mixing."""
