"""General-purpose DataFrame operators that handle data skew.

Claims have a hot key: the house account that hospitals bill for unidentified patients. No operator here sends all
rows of a key to one task. Rows that must be co-located are first aggregated to a size bounded by the date range.
"""
