"""Storage for job output tables, metrics and intermediate results.

All paths go through the Hadoop FileSystem API, so they can point to HDFS, an object store or a mount.
Tables are versioned: each overwrite creates a new directory (``<name>/v1``, ``<name>/v2``, ...) and
readers use the latest complete version. A run that fails midway therefore leaves the previous version
in use, and jobs never delete existing data from an output folder.
"""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.session import is_local

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Marker file that Spark writes after all data files are committed.
_SUCCESS_MARKER = "_SUCCESS"

# Scratch tables created in the innermost ``scratch_scope``.
_scoped_scratch: ContextVar[list[Folder]] = ContextVar("scoped_scratch")


class Folder:
    """A directory of named Parquet tables on storage accessible to all executors.

    Tables are compressed with ``codec``, which defaults to the session's compression codec.
    """

    def __init__(self, spark: SparkSession, path: str, codec: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.codec = codec

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self.codec)

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``rows`` as a new version of table ``name`` and read it back."""
        return _write_parquet(rows, self.next_version(name), partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel using ``run_concurrently``."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Build and write the table unless a complete version exists, making the stage restartable."""
        if existing_version := self.current_version(name):
            log.info("%s is already complete", existing_version.path)
            return self.read(name)
        return self.write(name, build_fn())

    def read(self, name: str) -> DataFrame:
        """Read the latest complete version of table ``name``."""
        if version := self.current_version(name):
            return self.spark.read.parquet(version.path)
        raise FileNotFoundError(f"{self.path} holds no complete table {name}")

    def report(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log run metrics and save them alongside the tables as ``<name>/v<N>/figures.json``."""
        payload = json.dumps(dict(metrics), default=str)
        log.info("%s: %s", name, payload)
        file_system, path = (self.next_version(name) / "figures.json")._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(f"{payload}\n".encode())
        finally:
            stream.close()

    def current_version(
        self, name: str, marker: str = _SUCCESS_MARKER
    ) -> Folder | None:
        """Return the latest version of ``name`` that contains the ``marker`` file, or None."""
        versions = (
            self / name / f"v{number}" for number in reversed(self._versions(name))
        )
        return next(
            (version for version in versions if (version / marker).is_file()), None
        )

    def next_version(self, name: str) -> Folder:
        """Return the folder for the next version of ``name``, which does not exist yet."""
        return self / name / f"v{max(self._versions(name), default=0) + 1}"

    def is_file(self) -> bool:
        """Return whether this path is an existing file rather than a directory."""
        file_system, path = self._locate()
        return file_system.isFile(path)

    def uri(self) -> str:
        """Return the fully qualified URI, resolved using the session's Hadoop configuration."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def numbered(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of entries named ``<prefix><number>``."""
        file_system, path = self._locate()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        matches = (
            re.fullmatch(rf"{prefix}(-?\d+)", e.getPath().getName()) for e in entries
        )
        return sorted(int(match.group(1)) for match in matches if match)

    def _versions(self, name: str) -> list[int]:
        return (self / name).numbered("v")

    def _locate(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint directory.

    Local sessions fall back to a temporary directory. All other sessions must configure one.
    """
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str, codec: str | None = None
) -> Folder:
    """Return the folder for ``output_dir`` if given, otherwise a unique path under the shared folder."""
    if output_dir:
        return Folder(spark, output_dir, codec)
    folder = (
        Folder(spark, get_shared_folder(spark).path, codec)
        / f"{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, folder.path)
    return folder


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so stragglers don't leave executors idle, and return their results."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage in a way that tolerates executor loss.

    The data is written to a new scratch table in the shared folder. The table is deleted when the
    enclosing ``scratch_scope`` exits or, if there is none, when the application exits.
    """
    scratch_folder = (
        get_shared_folder(rows.sparkSession) / f"scratch-{uuid.uuid4().hex}"
    )
    materialized_df = _write_parquet(rows, scratch_folder)
    file_system, path = scratch_folder._locate()
    file_system.deleteOnExit(path)
    _scoped_scratch.get([]).append(scratch_folder)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so long runs don't accumulate them."""
    scratch_folders = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            file_system, path = folder._locate()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without needing a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _write_parquet(
    rows: DataFrame, destination: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(
        destination.path, compression=destination.codec
    )
    return destination.spark.read.schema(rows.schema).parquet(destination.path)
