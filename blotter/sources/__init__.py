"""Inputs: stored tables, pipe-delimited text, export folders with line numbers, SQL views."""
