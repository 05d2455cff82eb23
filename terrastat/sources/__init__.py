"""Inputs: feed cleaning and delimited-file parsing."""
