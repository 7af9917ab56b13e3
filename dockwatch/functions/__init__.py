"""Column expressions for wall-clock time, feed field parsing and geographic distances."""
