"""DataFrame-to-DataFrame operators of the ingestion service."""
