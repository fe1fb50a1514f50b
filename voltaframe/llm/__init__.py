"""Operators that prepare large text, page and embedding tables for language-model training."""
