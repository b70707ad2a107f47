"""Named queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries never modify their input folder. Those that demonstrate a load or a repair run it on a
copy in the shared scratch space, then read back and return the result.

Each module has a ``*_sql`` counterpart with DuckDB reference SQL for the same results, written
for clarity rather than scale. The tests compare the two.
"""
