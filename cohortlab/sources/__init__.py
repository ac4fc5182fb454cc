"""Declared schemas, schema-checked reads and the CSV export of the extract."""
