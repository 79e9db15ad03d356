import os
import tempfile

from piezoflow.sources.photo_folder import read_photo_folder, scan_photo_folder


def test_photo_folder_ids_keep_their_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"007.jpg": b"\xff\xd8a", "7.jpg": b"", "IMG_0001.jpg": b"xyz", "notes.txt": b"skip"}
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    got = sorted((r.photo_id, r.n_bytes) for r in scan_photo_folder(spark, folder).collect())
    # Zero-length files are skipped by Spark's file scan.
    assert got == [("007", 3), ("IMG_0001", 3)]
    plan = scan_photo_folder(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema:")[-1].split("\n")[0]
    content = {r.photo_id: bytes(r.content) for r in read_photo_folder(spark, folder).collect()}
    assert content["007"] == b"\xff\xd8a"
