"""Small file-system helpers over the Hadoop FileSystem API.

They work on any URI Spark can write (local, HDFS, S3), which is what commit
markers and job logs need: a marker is written only after the data it vouches
for has been committed, so a restarted job trusts only marked outputs.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; fails if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Commit a small record under ``path``; the latest one counts.

    It is written under another name and then renamed, so a stop in between
    leaves no partial record.
    """
    draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_text(spark, draft, json.dumps(record))
    fs, source = _fs_and_path(spark, draft)
    _, target = _fs_and_path(spark, f"{path}.{time.time_ns():020d}")
    if not fs.rename(source, target):
        raise OSError(f"could not commit the record {path}")


def read_record(spark: SparkSession, path: str) -> dict | None:
    """The latest readable record committed under ``path``."""
    folder, _, name = path.rpartition("/")
    for entry in reversed(list_names(spark, folder)):
        if entry.startswith(f"{name}."):
            try:
                return json.loads(read_text(spark, f"{folder}/{entry}"))
            except ValueError:
                continue
    return None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``; empty if it is missing."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Stable digest of the size and modification time of the given inputs."""
    import hashlib

    digest = hashlib.sha1()
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(
                f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}"
            )
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())
