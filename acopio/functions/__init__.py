"""Shared column expressions for money, text, dates and times."""
