"""CSV exports for consumers outside the store."""
