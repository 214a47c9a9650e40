"""Generic table operators: surrogate keys, first row per key, top-k, checks, graphs."""
