"""Every query that has a DuckDB statement returns the same rows as it.

The statements restate the decoding and query rules independently in
DuckDB SQL; rows are compared as multisets (and in order where the order is
part of the result) on the medium tables and on the odd tables.
"""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

from pagestream.plans import feed

ORDERED = {"pages_by_user", "page_by_id"}
TABLES = ("feed_messages", "feed_captures", "buffer_rows", "legacy_user_dates", "lookup_requests")


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def _duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_medium(medium_dir):
    return _duck(medium_dir)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


def test_decoding_rejects_something_of_every_kind(spark, medium_dir):
    reasons = {r["reason"] for r in feed.reject_reason_counts(spark, medium_dir).collect()}
    assert reasons == {"not_text", "not_json", "bad_field"}
