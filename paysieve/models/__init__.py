"""Challenger and ranking models for the rules. None of them raises or suppresses an alert.

Each model is trained on the weeks before a given Monday, saved, and reloaded to score the weeks from that day on.
"""
