"""Preparation of text, web pages and vectors for language-model training."""
