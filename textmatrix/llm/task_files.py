"""Direct file I/O from Spark tasks, on any shared file system that PyArrow supports."""

import re
import uuid

import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark.sql import SparkSession

from textmatrix.cluster.filesystem import ATTEMPT_PREFIX, resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, to a fully qualified URI consistent across executors."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but fail fast if tasks would be unable to access the path."""
    resolve_filesystem(uri := qualify_path(spark, path))
    return uri


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, mapping s3a and s3n to s3."""
    try:
        return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"tasks cannot reach {uri} through PyArrow: {error}"
        ) from error


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file under the ``folder`` URI for range reads."""
    fs, path = resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


class AtomicFileWriter:
    """Write to a hidden temporary file, then rename it to its content hash once complete.

    A retried task therefore writes either the same file again or a second, unreferenced one.
    It never changes a file whose name an earlier attempt has reported.
    """

    def __init__(self, folder: str):
        self._fs, self._folder = resolve_filesystem(folder)
        self._fs.create_dir(self._folder)
        self._attempt = f"{self._folder}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
        self._stream = self._fs.open_output_stream(
            self._attempt, None, buffer_size=1 << 20
        )
        self._digest = xxhash.xxh3_128()
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append ``data`` and return its start offset."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)

    def publish(self, suffix: str, stem: str = "") -> str:
        """Commit the file and return its name. Pass ``stem`` only if output is deterministic."""
        self._stream.close()
        name = (stem or self._digest.hexdigest()) + suffix
        self._fs.move(self._attempt, f"{self._folder}/{name}")
        return name
