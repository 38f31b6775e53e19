"""Operators for preparing language-model training data: scoring, searching, joining and mixing."""
