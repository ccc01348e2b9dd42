"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames; `jobs` applies them to the
tables of an extract with production parameters.
"""
