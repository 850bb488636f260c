"""Column expressions built from native Spark functions. All are independent of the session time zone."""
