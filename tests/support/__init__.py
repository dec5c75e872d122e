"""Shared test inputs, comparison helpers and brute-force reference implementations."""
