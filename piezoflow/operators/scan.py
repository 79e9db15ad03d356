"""Ordered running values per key that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of one key to
one task. When one stream or one photo id holds a large share of the data that
task becomes the whole job. ``running_last`` splits each key into ordered
chunks (a coarse bucket of the ordering, such as the hour of the timestamp):

1. within each (key, chunk) a window computes the running value locally;
2. a per-(key, chunk) aggregate summarises each chunk to its last value, which
   is one row per chunk and so small even for a hot key;
3. a window over those summaries gives, for each chunk, the value carried in
   from all earlier chunks, and a join hands it back to the rows.

The chunk column must be monotone in the ordering: every row of a lower chunk
comes before every row of a higher chunk of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def time_chunk(ts: Column, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """A coarse, order-preserving bucket of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def running_last(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 chunk: str, value: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``keys``
    ordered by ``order``, up to and including the current row (``inclusive``)
    or strictly before it.

    ``order`` must make rows unique within a key, otherwise ties are broken
    arbitrarily.
    """
    keys = list(keys)
    order = list(order)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tmp_val = f"__{out}_val"
    tmp_local = f"__{out}_local"
    tmp_carry = f"__{out}_carry"
    tmp_last = f"__{out}_chunk_last"

    base = df.withColumn(tmp_val, value)
    upper = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, chunk).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, upper))
    with_local = base.withColumn(tmp_local, F.last(tmp_val, ignorenulls=True).over(local_w))

    # Last non-null value of every chunk: rows with a null value get a null
    # ordering key, which max_by skips.
    order_struct = F.struct(*order_cols)
    summary = (base.groupBy(*keys, chunk)
               .agg(F.max_by(F.col(tmp_val),
                             F.when(F.col(tmp_val).isNotNull(), order_struct)).alias(tmp_last)))
    carry_w = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (summary.withColumn(tmp_carry, F.last(tmp_last, ignorenulls=True).over(carry_w))
             .select(*keys, chunk, tmp_carry))

    joined = with_local.join(carry, on=[*keys, chunk], how="left")
    return (joined.withColumn(out, F.coalesce(F.col(tmp_local), F.col(tmp_carry)))
            .drop(tmp_val, tmp_local, tmp_carry))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                chunk: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order``, current
    row included, computed chunk by chunk like ``running_last``."""
    keys = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tmp_val, tmp_local, tmp_tot, tmp_carry = (f"__{out}_{s}" for s in ("val", "local", "tot", "carry"))
    base = df.withColumn(tmp_val, F.coalesce(value, F.lit(0)))
    local_w = (Window.partitionBy(*keys, chunk).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_local = base.withColumn(tmp_local, F.sum(tmp_val).over(local_w))
    totals = base.groupBy(*keys, chunk).agg(F.sum(tmp_val).alias(tmp_tot))
    carry_w = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (totals.withColumn(tmp_carry, F.coalesce(F.sum(tmp_tot).over(carry_w), F.lit(0)))
             .select(*keys, chunk, tmp_carry))
    joined = with_local.join(carry, on=[*keys, chunk], how="left")
    return (joined.withColumn(out, F.col(tmp_local) + F.coalesce(F.col(tmp_carry), F.lit(0)))
            .drop(tmp_val, tmp_local, tmp_carry))
