"""I/O for input tables, CSV files, the lead store and HTTP."""
