"""Operators that turn a corpus of text documents into training data for language models."""
