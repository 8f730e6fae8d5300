"""Hadoop file system helpers and staging tables that survive executor loss."""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_FOLDER_NAME_LENGTH = 160

_UNSAFE_IN_FOLDER_NAME = re.compile(rb"[^A-Za-z0-9._-]|^[._]")
_staging_scope: ContextVar[str | None] = ContextVar("staging_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which serves as the shared storage root.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when the application exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="sortroom-")
    file_system, hadoop_path = _resolve_filesystem(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared root."""
    return output_dir.rstrip("/") if output_dir else new_folder_path(spark, label)


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table under the shared root and read it back.

    Unlike a cache, the table survives executor loss, supports column pruning for each reader, and
    gives the optimizer accurate size statistics. It is deleted when the enclosing ``staging_scope``
    exits, or on application exit if there is no scope.
    """
    path = create_staging_folder(frame.sparkSession, label)
    frame.write.parquet(path, mode="append")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_staging_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder with the same lifetime as a staged table."""
    scope_dir = _staging_scope.get()
    path = ensure_folder(
        spark, f"{scope_dir or get_shared_root(spark)}/stage-{label}-{uuid.uuid4().hex}"
    )
    if scope_dir is None:
        file_system, hadoop_path = _resolve_filesystem(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return path


def ensure_folder(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    return path


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within the block on exit, so they do not accumulate in a streaming job."""
    folder = WorkFolder(spark, get_shared_root(spark))
    token = _staging_scope.set(folder.path)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        folder.discard()


class WorkFolder:
    """A unique folder for one run's intermediate data. Only the owning run can delete it."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent_dir}/{self.name}"

    def discard(self) -> None:
        file_system, hadoop_path = _resolve_filesystem(self._spark, self.path)
        file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small dict to a JSON file without triggering a Spark job."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps(metadata).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a file written by ``write_json_metadata``. Return an empty dict if it is missing or partially written."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    with closing(file_system.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return {}


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of a table's ``<column>=<value>`` partitions, or an empty list if the table is missing."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Fetch the listing as a single string: one JVM call per partition is slow for a table with years of batches.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)
    return re.findall(rf"/{column}=([^/,}}]*)[,}}]", listing)


def encode_folder_name(name: str) -> str:
    """Encode a name that may come from untrusted mail as a single, non-hidden ASCII path segment.

    Unsafe bytes are escaped as ``~`` plus two hex digits, and overlong names are truncated and
    suffixed with a hash. This prevents name collisions and path traversal.
    """
    name_bytes = name.encode()
    escaped_name = _UNSAFE_IN_FOLDER_NAME.sub(
        lambda match: b"~%02X" % match[0][0], name_bytes
    ).decode()
    if len(escaped_name) > MAX_FOLDER_NAME_LENGTH:
        return f"{escaped_name[:MAX_FOLDER_NAME_LENGTH]}~~{hashlib.sha256(name_bytes).hexdigest()[:32]}"
    return escaped_name or "~"


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for any URI that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
