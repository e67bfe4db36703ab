"""Order ingestion and cleaning: staging, field parsing, store matching and validation."""
