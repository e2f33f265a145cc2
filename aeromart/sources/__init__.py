"""Data sources and sinks: input tables, page files, stored tables and scratch space."""
