"""Query plans over a folder of source tables.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame: it reads the tables it needs with their declared schemas and
composes operators. Constants ending in ``_SQL`` state the same result in
plain SQL over views named after the tables; the test suite runs them in
DuckDB and compares.
"""
