"""End-to-end jobs over a folder of input tables.

Each job is a function ``(spark, folder) -> DataFrame``.  Jobs that have a
reference SQL statement of what they return keep it beside their code as a
``*_SQL`` constant (DuckDB dialect, over views of the input tables).
"""
