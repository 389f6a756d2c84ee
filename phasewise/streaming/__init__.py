"""Live phase feed: exactly-once ingestion and running aggregates."""
