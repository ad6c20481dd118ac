"""Opening files by URI in tasks, for formats that Spark's readers do not cover."""

from __future__ import annotations

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system a URI or plain path lies in, and its path there.

    Hadoop's names for S3 (``s3a``, ``s3n``) are understood too.
    """
    scheme, mark, rest = uri.partition("://")
    if not mark:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")
