"""Where jobs keep their outputs and restart state.

Everything lives under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext), so any
executor and a restarted driver see the same files. When neither is set, a
folder under the session's warehouse directory is used and registered as the
checkpoint directory; a cluster points both at shared storage.

Jobs never delete: each run writes into its own new folder, and restart
state is an append-only log of finished steps. A step is finished only once
its data is written and then its log entry appended, so a crash between the
two just repeats the step.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Bump when a job's output for the same inputs would change, so restart
# state written by an older version is not reused.
STATE_VERSION = "3"

_LOG_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("recorded_at", T.LongType()),
])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set from the warehouse folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_panelcast_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder of one job over given inputs and parameters, for restart state."""
    key = hashlib.sha1(repr((STATE_VERSION, job, inputs)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/panelcast/{job}/{key}"


def files_signature(spark: SparkSession, *paths: str) -> tuple[tuple[str, int, int], ...]:
    """Name, size and modification time of every file under ``paths``; changed inputs give another signature."""
    found = []
    for path in paths:
        root = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().getName(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def new_run_dir(base: str) -> str:
    """A fresh folder name under ``base`` that no earlier run has used."""
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def try_read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None):
    """The Parquet dataset at ``path``, or None when nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


_LOG_LOCK = threading.Lock()


class StepLog:
    """Append-only record of finished steps of one job: step name -> data path.

    A step recorded again replaces its earlier record, whose data stays where it
    is. That makes the record the one commit of a step: whatever stops a write
    before it, readers keep seeing the step as it was.

    Appends from threads of one application are serialised, because two
    concurrent Spark appends to one folder would share its temporary files.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.path = f"{base}/_steps"

    def finished(self) -> dict[str, tuple[str, str]]:
        df = try_read_parquet(self.spark, self.path, _LOG_SCHEMA)
        if df is None:
            return {}
        return {r["step"]: (r["path"], r["note"]) for r in df.orderBy("recorded_at").collect()}

    def record(self, step: str, path: str, note: str = "") -> None:
        self.record_together({step: path}, note)

    def record_together(self, paths: dict[str, str], note: str = "") -> None:
        """Record several steps by one file, so that all of them are finished or none."""
        now = time.time_ns()
        rows = self.spark.createDataFrame([(step, path, note, now) for step, path in paths.items()], _LOG_SCHEMA)
        with _LOG_LOCK:
            rows.coalesce(1).write.mode("append").parquet(self.path)


def write_step(spark: SparkSession, log: StepLog, step: str, df: DataFrame,
               note: str = "", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as step ``step`` into a new folder, log it, and return the written data.

    Reading the written copy back cuts the lineage, so later steps do not
    recompute earlier ones and the plan stays small across a long loop.
    """
    path = new_run_dir(f"{log.base}/{step}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    log.record(step, path, note)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def read_step(spark: SparkSession, log: StepLog, step: str,
              schema: T.StructType | None = None) -> DataFrame | None:
    done = log.finished()
    if step not in done:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(done[step][0])


def stored_step(spark: SparkSession, log: StepLog, step: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table of ``step``, built first if it is not finished."""
    done = read_step(spark, log, step)
    return write_step(spark, log, step, build()) if done is None else done
