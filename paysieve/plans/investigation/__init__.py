"""Evidence, cases and samples for investigators."""
