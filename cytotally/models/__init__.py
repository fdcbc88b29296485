"""Statistical models. Spark reduces the rows to sufficient statistics; NumPy solves the small systems."""
