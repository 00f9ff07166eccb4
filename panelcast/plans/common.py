"""Shared job plumbing: read the feeds and derive the history and panels once per job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULT_SPEC, PanelSpec
from panelcast.operators.dealing import sized_for
from panelcast.operators.history import sales_history
from panelcast.operators.panel import backfill_body_type, joined_history, joined_panel, stack_panel
from panelcast.sources.schemas import FEEDS
from panelcast.sources.tables import Feeds, feed_path, read_feeds


@dataclass
class Inputs:
    """The feeds of one data folder and the tables every job derives from them."""

    spark: SparkSession
    data_dir: str
    spec: PanelSpec = DEFAULT_SPEC

    @cached_property
    def feeds(self) -> Feeds:
        return read_feeds(self.spark, self.data_dir)

    @cached_property
    def sized(self) -> PanelSpec:
        """``spec`` with the number of tasks for tables of the feeds' size."""
        return sized_for(self.spec, self.spark, *(feed_path(self.data_dir, name) for name in FEEDS))

    @cached_property
    def history(self) -> DataFrame:
        """Current valid line per series-month, with ``mt``."""
        return sales_history(self.feeds.sales, self.sized)

    @cached_property
    def panel(self) -> DataFrame:
        """History rows and request rows, without covariates."""
        return stack_panel(self.history, self.feeds.requests, self.sized)

    @cached_property
    def joined(self) -> DataFrame:
        """Panel with search and discussion covariates."""
        return joined_panel(self.feeds.sales, self.feeds.requests, self.feeds.search,
                            self.feeds.replies, self.sized)

    @cached_property
    def joined_history(self) -> DataFrame:
        """History with search and discussion covariates."""
        return joined_history(self.feeds.sales, self.feeds.search, self.feeds.replies, self.sized)

    @cached_property
    def backfilled(self) -> DataFrame:
        """Panel with body types from each model's first sales line."""
        return backfill_body_type(self.panel, self.feeds.sales)

    @cached_property
    def feature_panel(self) -> DataFrame:
        """Joined panel with body types backfilled: the input of the lag features."""
        return backfill_body_type(self.joined, self.feeds.sales)
