"""Files of the session's folders, opened inside tasks by the paths that Spark uses."""

from __future__ import annotations

import pyarrow.fs

SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}
"""Beginnings of paths that only Spark knows, and those of the same files elsewhere."""


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path, and the path within it."""
    for scheme, other in SCHEMES.items():
        if path.startswith(scheme):
            path = other + path.removeprefix(scheme).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)
