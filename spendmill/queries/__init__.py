"""Built-in queries: functions that take a SparkSession and a data directory and return a DataFrame.

The data directory either contains each input table as ``<name>.parquet`` or is a warehouse. It is
never modified: queries that run a job use a new warehouse in the session's shared scratch space.

Each query module has a companion ``_sql`` module with independent reference implementations in
DuckDB SQL, where the query can be expressed in SQL. The tests compare the results of the two.
"""
