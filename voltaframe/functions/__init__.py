"""Column expressions: null-safe arithmetic, keys, text, URL, geo and classification maps."""
