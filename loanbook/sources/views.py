"""SQL access to the cleaned inputs and the loan detail."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Exposes each DataFrame to SQL under its name as a session temporary view."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Runs ``query`` with ``views`` registered; Catalyst plans it like the DataFrame API."""
    register_views(views)
    return spark.sql(query)
