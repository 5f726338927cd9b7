"""Shared directory where batch jobs publish reference data for running streaming stages."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from fraudloom.sources.commits import CommitTable
from fraudloom.sources.filesystem import Folder, join_path
from fraudloom.sources.scratch import scratch_dir
from fraudloom.sources.tables import Tables
from fraudloom.streaming.deviation import (
    SPENDING_BASELINE_SCHEMA,
    compute_spending_baselines,
)
from fraudloom.streaming.profiles import ProfileVersions
from fraudloom.streaming.scoring import CARD_FACTS_SCHEMA, build_card_facts
from fraudloom.streaming.serving import ModelBundle

FACT_DEPENDENT_STAGES = ("scoring", "versioned-scoring", "model-scoring", "deviations")


@dataclass(frozen=True)
class LiveFacts:
    """Reference data store. Each publish adds a version, and every micro-batch reads the latest."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "LiveFacts":
        """Open the store at `path`, or in a new scratch directory if no path is given."""
        return cls(spark, path or scratch_dir(spark, "facts"))

    def exists(self) -> bool:
        return Folder(self.spark, self.path).has_data()

    @property
    def cards(self) -> CommitTable:
        return CommitTable(self.spark, join_path(self.path, "cards"), CARD_FACTS_SCHEMA)

    @property
    def habits(self) -> CommitTable:
        return CommitTable(
            self.spark, join_path(self.path, "habits"), SPENDING_BASELINE_SCHEMA
        )

    @property
    def profiles(self) -> ProfileVersions:
        return ProfileVersions(self.spark, join_path(self.path, "profiles"))

    @property
    def model(self) -> ModelBundle:
        return ModelBundle(self.spark, join_path(self.path, "model"))

    def publish(self, tables: Tables, stages: Collection[str], today: date) -> None:
        """Compute and publish the reference data required by the given stages."""
        if "scoring" in stages or "versioned-scoring" in stages:
            self.cards.commit(build_card_facts(tables.transactions, tables.profiles))
        if "versioned-scoring" in stages:
            self.profiles.publish(tables.profile_history, today)
        if "model-scoring" in stages:
            self.model.prepare(tables, tables.transactions)
        if "deviations" in stages:
            self.habits.commit(compute_spending_baselines(tables.transactions))
