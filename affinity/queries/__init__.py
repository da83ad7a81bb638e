"""Predefined queries over a review site's tables. Each is a function that takes ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent reference queries in plain DuckDB SQL. These favour
readability over scalability; the tests compare the Spark results against them.
"""
