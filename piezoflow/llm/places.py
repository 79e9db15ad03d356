"""Rows of stored tables, told apart by their place in a file.

Row numbers that depend on how a scan is divided into tasks change when executors
come or go between two reads; a place does not.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, functions as F

from piezoflow.session import materialize

MARKS = 1 << 26  # bits, 8 MB


def stored(docs: DataFrame) -> DataFrame:
    """``docs`` if its rows come from files as they are or filtered, else a stored copy."""
    try:
        docs.metadataColumn("_metadata")
    except AnalysisException:
        return materialize(docs, "rows")
    return docs


def place(docs: DataFrame) -> Column:
    """A hash of the place of each row of a stored table, the same in every read.

    In tables of billions of rows two places may share a hash, so whoever joins on
    it compares the rows' contents as well.
    """
    at = docs.metadataColumn("_metadata")
    return F.xxhash64(at["file_path"], at["row_index"])


def likely_rows(rows: DataFrame, chosen: DataFrame, column: str) -> DataFrame:
    """Those of ``rows`` whose ``column``, a hash, may be one of ``chosen``'s.

    Keeps most other rows, with their texts, out of the shuffle of an exact join
    that follows. The chosen hashes are marked in bitmaps of MARKS bits in all,
    however many there are; the fuller these get, the more rows pass.
    """
    bit = F.pmod(F.col(column), F.lit(MARKS)) + 1
    marks = (chosen.groupBy(F.bitmap_bucket_number(bit).alias("marks_of"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("marks")))
    at = F.bitmap_bit_position(bit).cast("int")
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("marks_of"))
            .where(F.getbit(byte, at % 8) == 1).drop("marks_of", "marks"))
