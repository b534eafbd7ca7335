"""Masked tables and restricted extracts."""
