"""Column expressions shared by the plans; all are native Spark functions."""
