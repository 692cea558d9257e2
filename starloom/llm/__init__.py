"""Operators that prepare web pages and documents as training data for language models."""
