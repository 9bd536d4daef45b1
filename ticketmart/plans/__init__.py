"""Multi-step jobs that modify a warehouse: file ingestion, mart builds and the monthly run."""
