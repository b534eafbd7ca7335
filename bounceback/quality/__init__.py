"""Data quality checks. Failures are reported as rows and never raise exceptions."""
