"""File access from inside tasks, through the path's own file system.

Spark reads and writes tables itself; only formats it has no source for go
through here. A path may be a plain local path or a URI (``file:``, ``hdfs:``,
``s3:``, ``gs:``); an unsupported scheme raises instead of becoming a local
folder of that name.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def write_file(path: str, chunks) -> int:
    """Write byte chunks to ``path`` and return their total length.

    The bytes go to a uniquely named neighbour first and are moved into place,
    so a retried or speculative task never leaves a half-written file behind.
    """
    store, target = resolve(path)
    store.create_dir(target.rpartition("/")[0], recursive=True)
    part = f"{target}.{uuid.uuid4().hex}.tmp"
    size = 0
    with store.open_output_stream(part, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    store.move(part, target)
    return size
