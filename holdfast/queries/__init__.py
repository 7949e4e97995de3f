"""Predefined queries that run on a data directory with the default settings.

Every query takes `(spark, data_dir)`, where the directory contains one `NAME.parquet` per input table.
Queries that write output use a new workspace under `spark.checkpoint.dir`. Each module has a companion `_sql`
module with an independent reference implementation in DuckDB SQL; the tests compare the results of the two.
"""
