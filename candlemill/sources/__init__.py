"""Readers and writers for input datasets, incoming feed files, audit copies and stored tables."""
