"""Token ids of documents in ORC files.

Documents lie in ascending ``doc_id`` order, one row each, with their ids as an
array of integers, which ORC keeps run-length encoded. Row indexes and a Bloom
filter on ``doc_id`` let a reader skip stripes, and stripes are read in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType

from piezoflow.llm.tokens import default_tokenizer, text_encoder
from piezoflow.llm.workers import acyclic, ship_package
from piezoflow.session import delete_on_exit, new_work_dir

END_OF_TEXT = 0
ENCODED_AT_ONCE = 1000  # texts; bounds a worker's memory
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_FILE_SCHEMA = "part int, part_start long, doc_id long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None,
                      end_id: int = END_OF_TEXT) -> None:
    """Encode every whole text and write its ids to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has only the end id. Rows with a null ``doc_id`` come first, rows
    that share one are all kept, ordered by text. An empty table gives no rows.
    ``part`` numbers the files in order and ``part_start`` counts the ids before
    the document in its file, so positions in the whole stream need only one sum
    per file.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches):
        part, before = TaskContext.get().partitionId(), 0
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                rows = batch.slice(at, ENCODED_AT_ONCE)
                packed = encoder.encode(rows.column(1).to_pylist())
                end = np.array([end_id], "<u4").tobytes()
                counts = np.array([len(x) // 4 + 1 for x in packed])
                ends = np.cumsum(counts)
                ids = np.frombuffer(b"".join(x + end for x in packed), "<i4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(packed), part, np.int32)),
                    pa.array(before + ends - counts),
                    rows.column(0),
                    pa.array(counts.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids)),
                ], names=["part", "part_start", "doc_id", "n_tokens", "ids"])
                before += int(ends[-1])

    order = ["doc_id", "tie"]
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
         .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
         .mapInArrow(acyclic(encode), _FILE_SCHEMA)
         .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with ``start``, the number of ids before theirs, and their ids."""
    rows = spark.read.schema(_FILE_SCHEMA).orc(path)
    # One short row per file, fewer bytes than the file listing the driver holds anyway.
    files = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    raw = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
    ends = 4 * np.cumsum(ids.value_lengths().to_numpy())
    return pa.array([zlib.crc32(raw[start:end]) for start, end in zip([0, *ends[:-1]], ends)], pa.int64())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one's place and checksum."""
    ship_package(spark)
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    delete_on_exit(spark, path)
    return (read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")))
