"""Readers for the stored tables and the raw export files."""
