"""Readers and writers: input tables, a path-backed warehouse, feed files."""
