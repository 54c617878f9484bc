"""I/O for input tables, drop folders, lexicons, stored tables and scratch space."""
