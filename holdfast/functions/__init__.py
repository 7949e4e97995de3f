"""Column expressions and numerical routines that have no Spark built-in equivalent."""
