"""Ingestion steps upstream of the raw table: catalogue parsing, file extraction and cleaning."""
