"""Jobs that ingest deliveries into typed tables and sample them."""
