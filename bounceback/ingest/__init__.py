"""Load landed CSV files into typed raw tables."""
