"""Structured Streaming jobs: file-by-file loading of arriving exports and
running monitors over staging and the audit log."""
