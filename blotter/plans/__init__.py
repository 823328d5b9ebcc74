"""Jobs over the incident tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables from ``tables_dir`` (one Parquet file per table), composes operators
and returns the result lazily. Jobs that must write (stored datasets, saved
models, audit rows) write under the session's shared checkpoint folder.

Beside several jobs sits a DuckDB SQL text stating the same result over the
same tables, registered as views under their names; the tests compare the
two.
"""
