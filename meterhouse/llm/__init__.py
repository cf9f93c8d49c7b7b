"""Operators that turn a text corpus and its embeddings into training data for language models."""
