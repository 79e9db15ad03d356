"""Photos from an existing folder of ``<id>.jpg`` files.

Spark's own file sources skip empty files and names that start with '.' or '_', and
some ids do. This data source lists the folder itself and deals its files to tasks
by size. The id is the file name without its final '.jpg', exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from piezoflow.functions.files import open_folder
from piezoflow.functions.photos import FILE_SUFFIX
from piezoflow.sinks import versioned

TASK_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
FILE_COST = 64 << 10  # opening a file takes as long as reading this much

PHOTOS = T.StructType([
    T.StructField("photo_id", T.StringType()), T.StructField("stored_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
])
_ARROW = pa.schema([("photo_id", pa.string()), ("stored_at", pa.timestamp("us", "UTC")), ("content", pa.binary()),
                    ("n_bytes", pa.int64())])
LOG = T.StructType([*PHOTOS.fields, T.StructField("run_id", T.LongType())])


@dataclass
class PhotoFiles(InputPartition):
    """Names and modification times (microseconds) of one task's files."""

    files: list[tuple[str, int]]


class PhotoFolderReader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[PhotoFiles]:
        """Lists names and sizes, as any file source does, and no contents."""
        system, folder = open_folder(self.folder)
        tasks, filled = [PhotoFiles([])], 0
        for info in system.get_file_info(fs.FileSelector(folder)):
            if info.type == fs.FileType.File and info.base_name.endswith(FILE_SUFFIX):
                if filled > TASK_BYTES:
                    tasks.append(PhotoFiles([]))
                    filled = 0
                tasks[-1].files.append((info.base_name, info.mtime_ns // 1000))
                filled += info.size + FILE_COST
        return tasks

    def read(self, partition: PhotoFiles) -> Iterator[pa.RecordBatch]:
        system, folder = open_folder(self.folder)
        rows, held = [], 0
        for name, changed in partition.files:
            with system.open_input_stream(f"{folder}/{name}") as file:
                content = file.read()
            rows.append((name.removesuffix(FILE_SUFFIX), changed, content, len(content)))
            held += len(content)
            if held > BATCH_BYTES:
                yield self._batch(rows)
                rows, held = [], 0
        yield self._batch(rows)

    @staticmethod
    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


class PhotoFolder(DataSource):
    @classmethod
    def name(cls) -> str:
        return "photo_folder"

    def schema(self) -> T.StructType:
        return PHOTOS

    def reader(self, schema: T.StructType) -> PhotoFolderReader:
        return PhotoFolderReader(self.options["path"])


def read_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``.jpg`` file directly in ``folder``: ``photo_id``, ``stored_at``
    (modification time), ``content`` unchanged and ``n_bytes``."""
    spark.dataSource.register(PhotoFolder)
    return spark.read.format("photo_folder").load(folder)


def scan_photo_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ids, times and sizes without opening any file, for photos that are never empty
    and whose names start with neither '.' nor '_'."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{FILE_SUFFIX}").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+)\.jpg$", 1).alias("photo_id"),
                        F.col("modificationTime").alias("stored_at"), F.col("length").alias("n_bytes"))


def imported_photos(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The photo table below ``root``: of each photo, what the latest run wrote."""
    log = versioned.all_appended(spark, root, "photos", LOG, before=before)
    latest = log.groupBy("photo_id").agg(F.max("run_id").alias("run_id"))
    return log.join(latest, ["photo_id", "run_id"]).select(*PHOTOS.fieldNames())


def import_photo_folder(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring the photo table below ``root`` up to date with ``folder`` and return it.

    Photos replace those of the same id; photos without a file stay. Only new and
    changed ones are written, so importing an unchanged folder adds nothing.
    """
    runs = versioned.committed_runs(spark, root)
    run_id = runs[-1] + 1 if runs else 1
    seen = ["photo_id", "stored_at", "n_bytes", F.xxhash64("content").alias("hash")]
    held = imported_photos(spark, root).select(*seen)
    fresh = read_photo_folder(spark, folder).withColumn("hash", F.xxhash64("content"))
    changed = fresh.join(held, ["photo_id", "stored_at", "n_bytes", "hash"], "left_anti").drop("hash")
    attempt = versioned.Attempt(spark, root, run_id)
    attempt.write(changed.withColumn("run_id", F.lit(run_id).cast("long")).select(*LOG.fieldNames()), "photos")
    attempt.commit()
    return imported_photos(spark, root)
