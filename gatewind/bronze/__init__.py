"""Ingestion of landed rows into the typed, append-only bronze tables."""
