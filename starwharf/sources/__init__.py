"""I/O for source systems, landing CSV files, stored tables and scratch storage."""
