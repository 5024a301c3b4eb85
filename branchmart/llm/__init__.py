"""Operators that turn crawled documents into language-model training data."""
