"""Operators for preparing training text: filtering, de-duplication, tokenising and formatting."""
