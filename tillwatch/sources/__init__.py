"""Data I/O: schema definitions, CSV files, tables and stage output directories."""
