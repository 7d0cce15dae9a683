"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_FILES = 16
_FIRST_READ_BYTES = 8192


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash of the paths, their sizes and their modification times."""
    metadata = []
    for path in paths:
        fs, hadoop_path = _resolve_filesystem(spark, path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        metadata.append(
            (path, fs.getContentSummary(hadoop_path).getLength(), modified_at)
        )
    return uuid.uuid5(uuid.NAMESPACE_URL, repr(metadata)).hex


def read_first_lines(spark: SparkSession, uris: list[str]) -> list[bytes]:
    """Read the first line of each file as Spark's text reader would, with minimal read-ahead."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_cls = getattr(jvm, "java.net.URI")
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    text_cls = getattr(jvm, "org.apache.hadoop.io.Text")
    line_reader_cls = getattr(jvm, "org.apache.hadoop.util.LineReader")
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(hadoop_conf)

    def read_first_line(uri: str) -> bytes:
        hadoop_path = path_cls(uri_cls(uri))
        line = text_cls()
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        try:
            if codec := codec_factory.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            line_reader_cls(stream, _FIRST_READ_BYTES, b"\n").readLine(line)
        finally:
            stream.close()
        return bytes(line.copyBytes()).removeprefix("\ufeff".encode())

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_first_line, uris))


def literal(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    fs, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A newly created, randomly named folder. The library never deletes anything else.

    It is deleted on application exit unless removed earlier.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/staylens-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_filesystem(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
