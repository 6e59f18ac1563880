"""Operators that turn a raw web crawl into training data for language models."""
