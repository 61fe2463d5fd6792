"""Operators that turn a table of documents or vectors into language-model training data."""
