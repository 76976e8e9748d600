"""Readers that standardise each source type, and writers for tables and reports."""
