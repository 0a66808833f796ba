"""I/O for reading report files, JSON batches and tables, and writing to the warehouse."""
