"""Operators that turn crawled text into training data: filtering, deduplication, mixing, tokens."""
