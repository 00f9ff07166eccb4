"""Merging arriving sales lines into a stored history table.

The table is a log of valid sales lines in Parquet, partitioned by month index
``mt``. A merge appends its lines and never rewrites or removes a stored file,
so its cost follows the batch and not the table, and a crash at any moment
loses nothing. The current line of a series-month is the one with the largest
``line_no``, decided when the table is read. Merges therefore commute, and a
batch merged twice changes nothing; that is what makes replays after a failure
safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.functions.columns import month_index
from panelcast.operators.history import SALES_COLUMNS, latest_lines, split_valid
from panelcast.sources.schemas import SALES
from panelcast.sources.store import try_read_parquet

STORED_LINES = StructType([*SALES.fields]).add("mt", IntegerType())


def with_month(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return lines.withColumn("mt", month_index(spec.year_col, spec.month_col, spec.base_year))


def append_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Add ``df`` to the table at ``path``, in files of even size for each value of ``partition_by``."""
    df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...],
                         **options: str) -> None:
    """Replace, in the table at ``path``, exactly the partitions that ``df`` has rows for; ``options`` go to the writer.

    For results that can be derived again: a crash while partitions are being
    exchanged leaves them to the next run. ``df`` must not read from ``path``.
    """
    # Per-write option, so concurrent jobs of one session do not interfere.
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(*partition_by).parquet(path))


def read_lines(spark: SparkSession, path: str, months: Sequence[int] | None = None) -> DataFrame:
    """All lines stored at ``path`` with their month index, of ``months`` only if given."""
    lines = try_read_parquet(spark, path, STORED_LINES)
    if lines is None:
        return spark.createDataFrame([], STORED_LINES)
    return lines if months is None else lines.where(F.col("mt").isin(list(months)))


def read_history_table(spark: SparkSession, path: str, months: Sequence[int] | None = None,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The current line of every stored series-month, with its month index."""
    return latest_lines(read_lines(spark, path, months), spec)


def merge_lines(batch: DataFrame, history_path: str, quarantine_path: str | None = None,
                spec: PanelSpec = DEFAULT_SPEC) -> None:
    """Merge one batch of sales lines into the history table at ``history_path``.

    Invalid lines never reach the history; with ``quarantine_path`` they are
    appended to a quarantine table partitioned by reason.
    """
    valid, invalid = split_valid(batch.select(*SALES_COLUMNS), spec)
    append_partitioned(with_month(valid, spec), history_path, "mt")
    if quarantine_path is not None:
        append_partitioned(invalid, quarantine_path, "reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every rejected line once, with its reason, however often its batch was merged."""
    schema = StructType([*SALES.fields]).add("reason", "string")
    lines = try_read_parquet(spark, path, schema)
    return spark.createDataFrame([], schema) if lines is None else lines.distinct()


def arrival_batches(sales: DataFrame, unit: str = "quarter") -> tuple[DataFrame, list]:
    """The feed with an arrival period column, and the periods in arrival order.

    Replaying a feed batch by batch in this order reproduces how the history
    table was filled as lines arrived.
    """
    period = F.date_trunc(unit, F.col("loaded_at"))
    tagged = sales.withColumn("_arrival", period)
    periods = [r["_arrival"] for r in tagged.select("_arrival").distinct().orderBy("_arrival").collect()]
    return tagged, periods
