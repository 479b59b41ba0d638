"""I/O for input tables, CSV, monthly partitions, the catalog, stored tables and scratch space."""
