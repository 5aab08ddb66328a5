"""Column expressions shared by batch and streaming jobs. All are built from Spark built-ins."""
