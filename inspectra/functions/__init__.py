"""Column-level building blocks (return ``pyspark.sql.Column``)."""
