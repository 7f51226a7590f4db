"""Preparation of language-model training data: tokens, duplicates, languages,
toxicity, personal data, page text and packing."""
