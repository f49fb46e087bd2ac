"""Exchange rates, per-currency thresholds and flows between locations."""
