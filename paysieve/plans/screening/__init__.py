"""Weekly activity metrics, alerts and flagged payments."""
