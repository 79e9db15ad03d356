"""Access to a shared folder from Python workers, which have no Hadoop client."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI (file, hdfs, s3, gs)."""
    local = re.sub(r"^file:/+", "/", folder)
    if local.startswith("/"):
        return fs.LocalFileSystem(), local.rstrip("/")
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")
