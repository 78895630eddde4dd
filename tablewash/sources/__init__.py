"""I/O for CSV, whole files, stored tables, commit logs and scratch storage."""
