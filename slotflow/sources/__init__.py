"""Storage I/O: input files, the warehouse, exports and scratch space."""
