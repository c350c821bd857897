"""Operators that prepare text corpora, pages, vectors and conversations for training language models."""
