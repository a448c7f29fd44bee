"""Loading the raw tables the jobs read.

A tables folder holds one Parquet dataset per table (``<name>.parquet``).
Reading is lazy: Catalyst prunes columns and pushes filters into the scan,
so a job that needs two columns of a wide table reads only those.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carepipe.session import apply_required_conf

TABLE_NAMES = (
    "provider_registry",
    "location_snapshots",
    "location_feed",
    "dashboard_messages",
    "incident_log",
    "home_daily_reports",
    "care_plans",
    "activity_participation",
    "home_attributes",
    "compliance_audits",
    "risk_assessments",
    "rating_predictions",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).incident_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = apply_required_conf(spark)
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
