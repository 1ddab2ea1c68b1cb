"""Readers: text and whole files, skip patterns, JDBC tables, message streams."""
