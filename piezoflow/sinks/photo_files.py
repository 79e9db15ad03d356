"""Stored photos as ``<id>.jpg`` files in a shared folder, where their URLs expect them."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from piezoflow.functions.files import open_folder
from piezoflow.functions.photos import photo_file_name
from piezoflow.session import materialize

LONGEST_NAME = 255  # bytes, in common file systems


def can_be_file(photo_id):
    """Whether ``<id>.jpg`` names one file directly in a folder."""
    return ~photo_id.rlike(r"[/\\\x00]") & (F.octet_length(photo_file_name(photo_id)) <= LONGEST_NAME)


def _write(system, folder: str, name: str, content: bytes) -> None:
    """Write beside the target and move it there, so readers never see half a file."""
    partial = f"{folder}/.{uuid.uuid4().hex}.part"
    try:
        with system.open_output_stream(partial) as file:
            file.write(content)
        system.move(partial, f"{folder}/{name}")
    except BaseException:
        if system.get_file_info(partial).is_file:
            system.delete_file(partial)
        raise


def export_photos(store: DataFrame, folder: str) -> DataFrame:
    """Write every photo of ``store`` (``photo_id``, ``content``) to ``folder``.

    The executors that hold the photos write them. A file of the same name is
    replaced, others stay, so exporting twice leaves the same files. Photos whose id
    cannot be a file name are skipped. Returns one row per photo with its file name,
    size and SHA-256.
    """
    def run(batches):
        system, target = open_folder(folder)
        system.create_dir(target, recursive=True)
        for batch in batches:
            names, digests = batch.column("file_name").to_pylist(), []
            for name, content in zip(names, batch.column("content")):
                raw = content.as_py()
                if name is not None:
                    _write(system, target, name, raw)
                digests.append(None if name is None else hashlib.sha256(raw).hexdigest())
            yield pa.RecordBatch.from_arrays([
                batch.column("photo_id"), pa.array([name is not None for name in names], pa.bool_()),
                batch.column("file_name"), batch.column("n_bytes"), pa.array(digests, pa.string()),
            ], names=["photo_id", "exported", "file_name", "n_bytes", "sha256"])

    photo_id = F.col("photo_id")
    named = store.select("photo_id", F.when(can_be_file(photo_id), photo_file_name(photo_id)).alias("file_name"),
                         F.length("content").cast("long").alias("n_bytes"), "content")
    # Kept, because reading the plan again would write the files again.
    return materialize(named.mapInArrow(run, "photo_id string, exported boolean, file_name string, n_bytes long, "
                                             "sha256 string"), "photo-export")
