"""Small-file utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = get_fs_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in ``folder``, without recursing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint_files(
    spark: SparkSession, path: str | None, **options: str
) -> str | None:
    """Hash the paths, sizes and mtimes of the files at a path or glob. Return None if absent."""
    if path is None:
        return None
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.globStatus(hadoop_path):
        return None
    reader = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .options(**options)
    )
    return fingerprint_rows(reader.load(path).drop("content"))


def fingerprint_rows(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows in ``df``."""
    count, digest = df.agg(F.count("*"), bit_xor(xxhash64(*df.columns))).first()
    return f"{count}:{digest}"


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to ``new_path``, which must not already exist."""
    fs, src = get_fs_and_path(spark, path)
    _, dst = get_fs_and_path(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {path} to {new_path}")


class Journal:
    """Append-only log of numbered JSON files. Records are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[dict]:
        """Lazily yield the records from newest to oldest."""
        for seq_no in reversed(range(self._count())):
            fs, hadoop_path = get_fs_and_path(self.spark, self._path(seq_no))
            stream = fs.open(hadoop_path)
            try:
                content = bytes(stream.readAllBytes())
            finally:
                stream.close()
            yield json.loads(content)

    def append(self, record: dict) -> None:
        """Write a record to a temporary file, then rename it to the next sequence number."""
        fs, temp_path = get_fs_and_path(
            self.spark, join_path(self.folder, f"pending-{uuid4().hex}")
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        _, final_path = get_fs_and_path(self.spark, self._path(self._count()))
        if not fs.rename(temp_path, final_path):
            raise OSError(f"could not add {final_path}; is another job writing there?")

    def _path(self, seq_no: int) -> str:
        return join_path(self.folder, f"{seq_no:08d}.json")

    def _count(self) -> int:
        """Count records by exponential search over contiguous sequence numbers to avoid a listing."""

        def is_missing(seq_no: int) -> bool:
            return not exists(self.spark, self._path(seq_no))

        low, high = -1, 0
        while not is_missing(high):
            low, high = high, 2 * high + 1
        return bisect_left(range(high), True, lo=low + 1, key=is_missing)
