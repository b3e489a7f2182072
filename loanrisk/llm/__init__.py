"""Preparing text corpora for language-model training: filters, duplicates, personal data, mixing and scoring."""
