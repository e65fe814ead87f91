"""Column expressions shared by the operators: cell parsing, months and statistics."""
