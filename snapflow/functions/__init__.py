"""Column-level helpers: strict times, match keys, JSON fields, ids and tokens."""
