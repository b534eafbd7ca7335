"""Readmission measures and related metrics.

Each module defines DataFrame transformations, followed by the jobs that apply them to a source directory.
"""
