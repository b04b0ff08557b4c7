"""Operators for preparing language-model training text on Spark.

Each module holds one operator with its own general interface, plus one thin
function ``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
Nothing outside this package imports it.
"""
