"""Stored tables with atomic, versioned replacement.

Parquet has no transactional ``MERGE`` or swap, and overwriting a folder that
the same plan reads destroys its input. Every write therefore goes to a new
version folder, and the version becomes visible only once a row naming it is
appended to the table's commit log. A write that stops half way leaves an
unlisted folder that no reader ever sees; a reader always gets the last
complete version, so a table is replaced whole and never overwritten while it
is being read.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.calendar import ntz_literal

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("note", T.StringType(), True),
    ]
)


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: the cluster's ``spark.checkpoint.dir``.

    Only a local-mode session that names none gets a private folder of its
    own; on a cluster every executor must see the state, so a missing
    setting is an error rather than a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="shelfwise-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared state root for one run of a job."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{state_root(spark)}/shelfwise/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


class TableStore:
    """Named tables under one root (a dev or prod target, or a job's state).

    ``<root>/<name>/<version>/`` holds the data of each version and
    ``<root>/<name>/commits/`` the append-only log of published versions.
    A version may consist of parts that lie in the folders of several versions,
    so that a new version rewrites only the parts that change. Versions of several
    tables can be published by one row, in the log ``<root>/releases/``.
    A table has one writing job at a time (its schedule); any number of
    jobs may read it, and a new process always reads the log from storage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> list[dict]:
        """The rows of a commit log, or none if it doesn't exist yet.

        A log holds one short row per write. It is read from storage each time,
        so versions that other processes publish are seen at once.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return []
        rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/{name}").collect()
        return [row.asDict() | {"note": json.loads(row["note"] or "{}")} for row in rows]

    def history(self, name: str) -> list[dict]:
        """All published versions, oldest first."""
        entries = self._log(f"{name}/commits")
        for release in self._log("releases"):
            version = release["note"]["tables"].get(name)
            if version:
                entries.append(release | version)
        return sorted(entries, key=lambda e: (e["seq"], e["committed_at"]))

    def latest(self, name: str) -> dict | None:
        """The newest published version of a table, or None if it has none."""
        entries = self.history(name)
        return entries[-1] if entries else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def stage(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write the data of a new version without publishing it."""
        path = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def _append(self, log: str, seq: int, path: str, note: dict) -> None:
        """Add one row to a log; it becomes visible as a whole or not at all."""
        row = {
            "seq": F.lit(seq).cast("long"),
            "version": F.lit(path.rsplit("/", 1)[-1]),
            "path": F.lit(path),
            "committed_at": ntz_literal(_dt.datetime.now()),
            "note": F.lit(json.dumps(note, default=str, sort_keys=True)),
        }
        one = self.spark.range(0, 1, numPartitions=1).select(*(row[c].alias(c) for c in _COMMIT_SCHEMA.names))
        one.write.mode("append").parquet(f"{self.root}/{log}")

    def publish(self, name: str, path: str, note: dict | None = None) -> int:
        """Make a staged version the current one by appending it to the log."""
        current = self.latest(name)
        seq = 0 if current is None else current["seq"] + 1
        self._append(f"{name}/commits", seq, path, note or {})
        return seq

    def publish_together(self, versions: dict[str, tuple[str, dict]]) -> None:
        """Make staged versions of several tables current at once: all of them or none.

        ``versions`` gives the folder and note of each table.
        """
        newest = [found["seq"] for found in map(self.latest, versions) if found]
        tables = {name: {"path": path, "note": note} for name, (path, note) in versions.items()}
        self._append("releases", max(newest, default=-1) + 1, self.root, {"tables": tables})

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        note: dict | None = None,
    ) -> str:
        """Replace a table whole: stage a new version, then publish it."""
        path = self.stage(df, name, partition_by)
        self.publish(name, path, note)
        return path

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the current version, optionally with its known schema."""
        current = self.latest(name)
        if current is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.read_version(current, schema)

    def read_version(self, version: dict, schema: T.StructType | None = None) -> DataFrame:
        """Read one entry of the log: the parts its note lists, or else its own folder."""
        parts = version["note"].get("parts") or {}
        return self.read_path([part["path"] for part in parts.values()] or version["path"], schema)

    def read_path(self, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*([path] if isinstance(path, str) else path))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df


def write_table(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` in ``target`` (a dev or prod location) whole."""
    return TableStore(df.sparkSession, target).write(df, name, partition_by)


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the current version of table ``name`` in ``target``."""
    return TableStore(spark, target).read(name)
