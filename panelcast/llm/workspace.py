"""Intermediate tables in the shared checkpoint folder.

Writing an intermediate result and reading it back cuts its lineage: a lost
executor repeats only the step it was on, and text is scanned once however
often the result is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.store import checkpoint_root, new_run_dir


def new_table_path(spark: SparkSession, name: str) -> str:
    """A folder for a table called ``name`` that no earlier run has used."""
    return new_run_dir(f"{checkpoint_root(spark)}/panelcast/corpus/{name}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back."""
    spark = df.sparkSession
    path = new_table_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` after a reliable checkpoint; for small tables of a loop."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def looked_up(rows: DataFrame, table: DataFrame, on: Sequence[str], by: str, parts: int = 256) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for each value of ``on``.

    The rows of a value are dealt to ``parts`` parts by the column ``by``, so a
    value that very many rows hold is no single task; only these parts of it are
    looked up in ``table``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    by_part = dealt.select(*on, "_part").distinct().join(table, list(on))
    return dealt.join(by_part, [*on, "_part"]).drop("_part")
