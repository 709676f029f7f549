"""I/O for input tables, text files, saved models, job outputs and scratch space."""
