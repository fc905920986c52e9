"""Operators for preparing language-model training data: filtering, near-duplicate
removal, mixing, tokenisation, formatting, scoring and similarity search."""
