"""Column expressions shared by the jobs, made of built-in Spark functions."""
