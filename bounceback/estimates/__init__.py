"""Data sketches, confidence intervals and statistical models."""
