"""Files that tasks write and read themselves, on any file system pyarrow can reach (local, HDFS, S3, GCS)."""

from __future__ import annotations

from pyarrow import fs as pafs


def locate(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path``, a Hadoop-style URI or a plain path, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    for hadoop_scheme in ("s3a://", "s3n://"):
        if path.startswith(hadoop_scheme):
            path = "s3://" + path[len(hadoop_scheme):]
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def create(path: str):
    """A stream into a new file, written as given whatever its name ends in; missing folders are made."""
    fs, inner = locate(path)
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return fs.open_output_stream(inner, compression=None)


def write_bytes(path: str, data: bytes) -> None:
    with create(path) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    """The whole of a small file."""
    fs, inner = locate(path)
    with fs.open_input_file(inner) as file:
        return file.read()
