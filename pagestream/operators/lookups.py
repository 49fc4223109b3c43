"""Ad-hoc lookups over all history: domains, pages by user or id, activity.

Each lookup is a filter with a literal key followed by a small aggregation.
On a stored event table the key filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.functions import times


def domains(events: DataFrame) -> DataFrame:
    """Every domain with page creations (unordered)."""
    return events.select("domain").distinct()


def pages_by_user(events: DataFrame, user_id: int) -> DataFrame:
    """Distinct URIs created by one user id, ascending by code point."""
    return (
        events.filter(F.col("user_id") == F.lit(user_id).cast("bigint"))
        .select("uri")
        .distinct()
        .orderBy("uri")
    )


def domain_page_count(events: DataFrame, domain: str) -> DataFrame:
    """Always one row: distinct URIs of the domain, 0 when it is unknown."""
    return events.filter(F.col("domain") == F.lit(domain)).agg(
        F.count_distinct("uri").alias("page_count")
    )


def page_by_id(events: DataFrame, page_id: int) -> DataFrame:
    """Distinct URIs carrying one page id on any domain, ascending."""
    return (
        events.filter(F.col("page_id") == F.lit(page_id).cast("bigint"))
        .select("uri")
        .distinct()
        .orderBy("uri")
    )


def user_activity(user_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Per user id, the stored creations with ``start <= dt <= end``.

    ``page_count`` counts (dt, uri) keys, so a URI created twice counts twice;
    ``user_name`` is that of the user's earliest key by (dt, uri).
    """
    lo = F.to_timestamp(F.lit(start), times.TEXT_FORMAT)
    hi = F.to_timestamp(F.lit(end), times.TEXT_FORMAT)
    return (
        user_dates.filter((F.col("dt") >= lo) & (F.col("dt") <= hi))
        .groupBy("user_id")
        .agg(
            F.min_by("user_name", F.struct("dt", "uri")).alias("user_name"),
            F.count(F.lit(1)).alias("page_count"),
        )
    )
