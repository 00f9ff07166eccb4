"""Reading the input feeds.

A data folder holds one Parquet dataset per feed, named after the feed
(``monthly_sales.parquet`` and so on). Scans are lazy and carry the declared
schema, so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.schemas import ACTUALS, FEEDS, SALES
from panelcast.sources.store import files_signature


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one feed with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(data_dir, name))


def read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the later part of the sales feed, which holds the requested months."""
    return spark.read.schema(SALES).parquet(feed_path(data_dir, ACTUALS))


@dataclass(frozen=True)
class Feeds:
    sales: DataFrame
    search: DataFrame
    replies: DataFrame
    requests: DataFrame


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Lazy scans of all four feeds."""
    return Feeds(
        sales=read_feed(spark, data_dir, "monthly_sales"),
        search=read_feed(spark, data_dir, "search_volume"),
        replies=read_feed(spark, data_dir, "user_replies"),
        requests=read_feed(spark, data_dir, "forecast_requests"),
    )


def feeds_signature(spark: SparkSession, data_dir: str, *others: str) -> str:
    """Digest of the feed files' names, sizes and times, to tell restart state of changed feeds apart."""
    told = files_signature(spark, *(feed_path(data_dir, name) for name in (*sorted(FEEDS), *others)))
    return hashlib.sha256(repr(told).encode()).hexdigest()
