"""Tests for the corpus operators, mostly against brute-force references on small edge-case tables."""
