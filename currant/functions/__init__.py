"""Column expressions shared by the jobs: JSON handling, labels and time buckets."""
