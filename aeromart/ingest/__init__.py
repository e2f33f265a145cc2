"""Ingest fetched API pages into the raw table, with a request quota and an audit trail."""
