"""Incremental jobs over landing sources: parsed-message ingest, running counts and upserts."""
