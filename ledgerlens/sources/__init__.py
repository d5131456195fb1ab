"""Declared schemas, readers for the bank's tables and writers for results."""
