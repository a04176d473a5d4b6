"""Readers and writers for the landing directory and the warehouse."""
