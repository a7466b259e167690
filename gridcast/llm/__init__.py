"""Preparation of language-model training data: deduplication, filtering, scoring, mixing and archiving."""
