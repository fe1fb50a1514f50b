"""Table operators: reshape, union, de-duplication, ids, spatial and fuzzy joins, checks."""
