"""Jobs: ingestion, presentation reports, catalog registration and analytics."""
