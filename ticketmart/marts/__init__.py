"""The dimensional model: staging, the fact table, dimensions and rollups."""
