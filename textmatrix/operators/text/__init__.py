"""Operators over words, lines and files."""
