"""Composite jobs and named queries. Every query is a function of ``(spark, tables_dir)`` that reads
the Parquet tables in ``tables_dir`` (teams, squad_snapshots, landed_files, fetch_log) and returns a
DataFrame; jobs that store layers write them under the session's shared folder first."""
