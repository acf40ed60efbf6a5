"""Ordered per-account scans that stay parallel when one account is huge.

A plain ``Window.partitionBy(account)`` puts every row of an account in one
task; with one account holding a large share of the ledger that task is the job.
Here rows are split into chunks ``(key, bucket)`` where the bucket rises with the
sort order (an hour of posting time, a block of ids). Per-chunk totals are a
small table; a window over it gives each chunk the total of earlier chunks of
its key, and a window inside each chunk finishes the job. Every full-size
shuffle is keyed by ``(key, bucket)``, so a busy account spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_null_safe(rows: DataFrame, chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null account is a key too)."""
    right = chunks.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                          *[c for c in chunks.columns if c not in keys])
    cond = [rows[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    return rows.join(right, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def running_sums(df: DataFrame, key: str | list[str], bucket: Column, order: list[Column], values: dict[str, Column],
                 with_key_totals: bool = False) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that value over the
    key's rows in ``(bucket, *order)`` order, current row included.

    ``bucket`` must be non-decreasing in that order. With ``with_key_totals``
    each row also gets ``<name>_key_total``, the sum over all rows of its key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    staged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)

    chunk = staged.groupBy(*keys, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_c_{n}") for n in values])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = chunk.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_c_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values],
        *([F.sum(f"_c_{n}").over(whole).alias(f"{n}_key_total") for n in values] if with_key_totals else []),
    )

    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = _join_null_safe(staged, offsets, [*keys, "_bucket"])
    for name in values:
        out = out.withColumn(name, (F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(inside)))
    drop = ["_bucket"] + [f"_v_{n}" for n in values] + [f"_o_{n}" for n in values]
    return out.drop(*drop)


def running_max_before(df: DataFrame, key: str, bucket: Column, order: list[Column], value: Column,
                       name: str, inclusive: bool = False) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` among the key's rows before
    each row in ``(bucket, *order)`` order, the row itself too when ``inclusive``."""
    staged = df.withColumn("_bucket", bucket).withColumn("_v", value)
    chunk = staged.groupBy(key, "_bucket").agg(F.max("_v").alias("_c"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk.select(key, "_bucket", F.max("_c").over(earlier).alias("_o"))
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                           0 if inclusive else -1)
    out = _join_null_safe(staged, offsets, [key, "_bucket"])
    out = out.withColumn(name, F.greatest(F.col("_o"), F.max("_v").over(inside)))
    return out.drop("_bucket", "_v", "_o")


def text_ranks(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: 1, 2, ... by ascending ``column`` (unique texts), counted per sorted partition, so no task sees all rows."""
    placed = df.repartitionByRange(column).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(column))
    return placed.join(offsets, "_part").withColumn(name, F.col("_before") + inside).drop("_part", "_before")
