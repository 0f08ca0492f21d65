"""Column expressions: geometry, projection, times and text formats."""
