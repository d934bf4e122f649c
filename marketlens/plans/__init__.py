"""Predefined queries and jobs over a directory of tables, each a function of ``(spark, data_dir)``.

A plan binds an operator or a job to the input tables, using its default parameters. Plans that
write use a temporary warehouse and return the data read back from it. Where a result can be
expressed in SQL, the constant next to the plan holds the equivalent DuckDB query, and the tests
compare the two.
"""
