"""Warehouse models and served queries as DataFrame plans."""
