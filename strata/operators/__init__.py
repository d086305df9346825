"""Reusable DataFrame operators: deduplication, version dating, keys, joins, checks, quantiles, loads."""
