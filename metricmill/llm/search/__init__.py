"""Exact maximum inner product search using branch and bound on sharded ball trees."""
