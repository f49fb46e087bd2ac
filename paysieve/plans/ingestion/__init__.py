"""Payment ingestion and type casting."""
