"""Access to the landed tables and to the shared work folder.

A landing zone is a folder holding one Parquet dataset per feed
(``<root>/<name>.parquet``).  Jobs read tables through :class:`Landing` so a
table is scanned once per plan and Catalyst can push filters and column
pruning into each scan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Feeds and dimensions of the air-travel landing zone.
TABLE_NAMES = (
    "countries",
    "lookups",
    "locations",
    "ticket_deltas",
    "ticket_history",
    "flight_searches",
    "flight_capacity",
    "entry_bulletins",
    "case_reports",
    "interest_series",
    "policy_tracker",
    "landed_payloads",
    "feed_files",
)


class Landing:
    """A folder of landed Parquet tables, read lazily and cached per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist state (ingest logs, stream checkpoints, stored tables)
    write below it, so every executor sees the same files and a later session
    finds what an earlier one stored.  Without the setting, a checkpoint folder
    set on the running context is used; a single-machine session without
    either gets a private temporary folder, a cluster session fails.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    known = spark.sparkContext._jsc.sc().getCheckpointDir()
    if known.isDefined():
        return known.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flightpulse-work-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and continue from the written copy.

    Used for results that several later steps read (panels, anchors): the
    lineage is cut, a lost executor costs a re-read instead of a recompute,
    and later filters and column choices reach the scan of the copy.
    """
    path = run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


class Files:
    """Small file-system helpers over the Hadoop FileSystem API (works for any URI)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def delete(self, path: str) -> None:
        """Remove a folder this job made itself earlier in the same run."""
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def rename(self, src: str, dst: str) -> bool:
        ps, fs = self._fs(src)
        pd, _ = self._fs(dst)
        return fs.rename(ps, pd)
