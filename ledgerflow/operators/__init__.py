"""Reusable DataFrame operators: checks, picks per key, joins, keys, profiles, loads."""
