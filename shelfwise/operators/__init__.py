"""Reusable relational building blocks, all expressed with the DataFrame API."""
