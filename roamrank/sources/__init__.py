"""I/O for input tables, CSV files, job outputs, models and scratch space."""
