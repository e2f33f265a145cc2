"""Cross-package pipelines and the catalog of named queries."""
