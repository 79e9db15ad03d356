"""Shards of bounded size by extendible hashing.

A row's hash is read bit by bit: a bucket that exceeds the byte limit splits on
the next bit, all others stay whole. The directory lists the buckets, each a
hash prefix with its depth, so most shards hold a large share of the limit
whatever the sizes of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from piezoflow.session import materialize

KEY_BITS = 32  # bits of the key's own hash; the bits after them tell rows of one key apart
MAX_DEPTH = 63
BITS_AT_ONCE = 8


def prefix(code: Column, depth: int) -> Column:
    """The first ``depth`` of a 63-bit code's bits."""
    return F.shiftright(code, MAX_DEPTH - depth)


def hash_codes(rows: DataFrame, key: str, content: str) -> Column:
    """63 hash bits: the key's, then the content's mixed with the row's position."""
    own = F.xxhash64(F.col(key)).bitwiseAND((1 << KEY_BITS) - 1)
    rest = F.xxhash64(F.col(content), F.monotonically_increasing_id()).bitwiseAND((1 << (MAX_DEPTH - KEY_BITS)) - 1)
    return F.shiftleft(own, MAX_DEPTH - KEY_BITS).bitwiseOR(rest)


def build_directory(coded: DataFrame, limit: int) -> DataFrame:
    """Buckets as (``bucket``, ``depth``, ``shard_bytes``, ``shard_rows``).

    ``coded`` has ``code`` and ``bytes``. Sizes are summed for several bits at once
    and rolled up bit by bit: a bucket stands where it fits the limit and the one
    it was split from does not. Only rows of buckets that still do not fit are
    summed again, on further bits. A single row above the limit has its own bucket.
    """
    done, open_rows, depth = None, coded, 0
    while True:
        below = min(MAX_DEPTH, depth + BITS_AT_ONCE)
        sizes = (open_rows.groupBy(prefix(F.col("code"), below).alias("leaf"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(below))).alias("depth")
        nodes = materialize(
            sizes.select("leaf", "bytes", "n", levels)
            .groupBy("depth", F.call_function("shiftright", F.col("leaf"), F.lit(below) - F.col("depth")).alias("bucket"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows")), "shard-sizes")
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == MAX_DEPTH)
        too_big = nodes.where(~fits).select((F.col("depth") + 1).alias("depth"), F.col("bucket").alias("parent"))
        settled = nodes.where(fits).withColumn("parent", F.shiftright("bucket", 1))
        split = settled.join(too_big, ["depth", "parent"], "left_semi")
        found = split.unionByName(settled.where(F.col("depth") == 0)) if depth == 0 else split
        found = found.select("bucket", "depth", "shard_bytes", "shard_rows")
        done = found if done is None else done.unionByName(found)
        rest = nodes.where(~fits & (F.col("depth") == below)).select(F.col("bucket").alias("leaf"))
        if rest.isEmpty():
            return done
        open_rows = (open_rows.withColumn("leaf", prefix(F.col("code"), below)).join(rest, "leaf", "left_semi")
                     .select("code", "bytes"))
        depth = below


def assign_shards(rows: DataFrame, limit: int, key: str = "doc_id", content: str = "text") -> DataFrame:
    """The shard of every row: ``key``, ``bytes`` and the directory entry.

    ``bytes`` is the size of ``content`` in UTF-8, 0 for null. ``shard`` names a
    bucket by its bits, the empty string if one bucket holds all. Rows of one key
    stay together until their bucket has used up the key's bits; then their
    contents divide them, and copies of one row by position, so a key with a large
    share of the rows is split as well. An empty table has no shards.
    """
    size = F.coalesce(F.octet_length(F.col(content)), F.lit(0)).cast("long")
    coded = materialize(rows.select(F.col(key), size.alias("bytes"), hash_codes(rows, key, content).alias("code")), "shard-codes")
    directory = materialize(build_directory(coded, limit), "shard-directory")
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]  # 64 at most
    # A code lies in exactly one bucket, so of its prefixes exactly one is listed.
    candidates = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), prefix(F.col("code"), d).alias("bucket"))
                                     for d in sorted(depths) or [0]]))
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(bucket), depth, '0')"))
    return (coded.select(key, "bytes", candidates.alias("at")).select(key, "bytes", "at.*")
            .join(directory, ["depth", "bucket"])
            .select(key, "bytes", bits.alias("shard"), "depth", "shard_bytes", "shard_rows"))


SHARD_BYTES = 64 << 20


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of at most 64 MB of text."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), SHARD_BYTES)
