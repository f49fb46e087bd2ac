"""Screening logic, implemented as DataFrame transformations."""
