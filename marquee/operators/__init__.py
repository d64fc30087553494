"""Reusable DataFrame steps: latest rows, movie columns, change feeds, keys, merges and marts."""
