"""The conformed models: two staging views over the raw tables, and three marts derived from them."""
