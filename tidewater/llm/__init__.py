"""Operators for preparing text corpora: tokens, duplicates, language, markup,
personal data, source mixing and URL filtering."""
