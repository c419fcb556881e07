"""The previous row of an ordered sequence, without one task per key.

``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to one task; a team that holds a
large share of all documents would then sort its whole history in one place. :func:`with_previous`
splits each key's sequence into time buckets (days by default):

1. ``lag`` within (key, bucket) - small windows;
2. the last row of every (key, bucket) - a map-side combined aggregate, one row per key and bucket;
3. ``lag`` over those bucket summaries per key - a few hundred rows per key;
4. the first row of a bucket takes its previous value from the last row of the bucket before.

The result equals a plain ``lag`` over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_bucket(ts: str) -> Column:
    """Days since the epoch of a timestamp column, as the default sequence bucket."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for ``order`` and every column in ``values``: the values of the previous row
    of the same key by ``order`` (NULL for the first row). ``order`` must be unique within a key."""
    keys = list(keys)
    cols = [order, *[v for v in values if v != order]]
    b = bucket if bucket is not None else day_bucket(order)
    data = df.withColumn("_bucket", b)
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(order)
    for c in cols:
        data = data.withColumn(f"_in_{c}", F.lag(c).over(w_in))
    data = data.withColumn("_first", F.row_number().over(w_in) == 1)

    last = data.groupBy(*keys, "_bucket").agg(F.max(F.struct(*cols)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(w_b).alias("_carry"))

    joined = data.join(carried, [*keys, "_bucket"], "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"_in_{c}"))
        )
    return joined.drop("_bucket", "_first", "_carry", *[f"_in_{c}" for c in cols])
