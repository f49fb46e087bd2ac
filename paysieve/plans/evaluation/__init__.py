"""Evaluation of the rules and candidate thresholds against the labels."""
