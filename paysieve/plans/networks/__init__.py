"""Network analysis of fund flows across multiple accounts."""
