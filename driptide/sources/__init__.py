"""Data I/O: declared schemas, catalog tables, export files and versioned tables."""
