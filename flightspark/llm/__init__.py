"""Operators that turn web-scale text into language-model training data."""
