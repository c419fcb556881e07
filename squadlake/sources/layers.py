"""Stored layers and their SQL catalog entries.

Layers are written with a full overwrite. Parquet is the default format; any format Spark can write
(for example a table format on the cluster's classpath) can be named instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_layer(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the layer at ``path``; with ``partition_by``, one folder per value."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a stored layer. A declared ``schema`` keeps partition values typed as written (no
    inference turning '007' into 7), and ``columns`` restores the written column order."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return df.select(*columns) if columns else df


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it does not exist (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def _plain(location: str) -> str:
    """A location without scheme and closing slash, for comparison."""
    return re.sub(r"^\w+:/*", "/", location).rstrip("/")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Register an external table over a stored layer if absent, then make every partition folder
    visible and drop cached file listings so a rewrite is seen at once.

    An external table over another location is registered anew; its files stay. Any other table of that
    name is an error.
    """
    if spark.catalog.tableExists(name):
        details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if details.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if _plain(details["Location"]) != _plain(path):
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        cols = ""
        if schema is not None:
            cols = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        parts = ""
        if partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt}{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
