"""Readers and writers for input tables, text files, published outputs and persisted state."""
