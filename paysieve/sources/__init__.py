"""Readers and writers for CSV exports, the payment feed, stored tables and shared scratch space."""
