"""Exact and approximate profiles of the payment table."""
