"""Operators on matrices stored as DataFrames of (i, j, v) cells in coordinate (COO) format."""
