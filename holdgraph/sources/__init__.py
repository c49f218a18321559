"""Readers and writers for registry tables, feed and graph text files, and stored tables."""
