"""Whole feed events from captured server-sent-event lines.

An empty line ends an event.  Its payload may span several ``data:`` lines, and
its id is the latest one given in the capture.  After a reconnect the feed
sends events again, with the same id and payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagestream.operators import events as ev

#: Lines of a capture that are numbered together, so that a long one is spread over tasks.
CHUNK_LINES = 10_000


def _ends_event() -> Column:
    return F.col("value") == ""


def _given_id() -> Column:
    return F.when(F.col("value").startswith("id:"), F.btrim(F.substring("value", 4, 1 << 30), F.lit(" \t")))


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``event``, how many events of the capture end before the line, and ``id``, the latest up to it."""
    chunked = lines.select("*", F.floor(F.col("line_no") / CHUNK_LINES).alias("chunk"), _ends_event().cast("int").alias("ends"), _given_id().alias("own_id"))
    earlier = Window.partitionBy("capture_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        chunked.groupBy("capture_id", "chunk")
        .agg(F.sum("ends").alias("n"), F.max_by("own_id", F.when(F.col("own_id").isNotNull(), F.col("line_no"))).alias("last_id"))
        .select(
            "capture_id",
            "chunk",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("events_before"),
            F.last("last_id", ignorenulls=True).over(earlier).alias("id_before"),
        )
    )
    so_far = Window.partitionBy("capture_id", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = chunked.withColumns(
        {"event": F.sum("ends").over(so_far) - F.col("ends"), "id": F.last("own_id", ignorenulls=True).over(so_far)}
    )
    return within.join(before, ["capture_id", "chunk"]).withColumns(
        {"event": F.col("event") + F.col("events_before"), "id": F.coalesce("id", "id_before")}
    )


def whole_events(lines: DataFrame) -> DataFrame:
    """``capture_id``, ``line_no`` of the first payload line, ``event_id`` and ``payload`` of ended events.

    Events without payload are left out; ``event_id`` is null where the id is
    empty or none was given.
    """
    payloads = ev.sse_payloads(lines).select("capture_id", "line_no", "payload")
    with_payloads = _numbered(lines).join(payloads, ["capture_id", "line_no"], "left")
    piece = F.when(F.col("payload").isNotNull(), F.struct("line_no", "payload"))
    return (
        with_payloads.groupBy("capture_id", "event")
        .agg(
            F.array_sort(F.collect_list(piece)).alias("pieces"),
            F.max("ends").alias("ended"),
            F.max(F.when(F.col("ends") == 1, F.col("id"))).alias("id"),
        )
        .filter("ended = 1 AND size(pieces) > 0")
        .select(
            "capture_id",
            F.col("pieces")[0]["line_no"].alias("line_no"),
            F.nullif("id", F.lit("")).alias("event_id"),
            F.array_join(F.transform("pieces", lambda p: p["payload"]), "\n").alias("payload"),
        )
    )


def open_lines(lines: DataFrame) -> DataFrame:
    """The lines that later ones of their capture still need: the event not ended, and the latest id."""
    last = lines.groupBy("capture_id").agg(
        F.max(F.when(_ends_event(), F.col("line_no"))).alias("last_end"), F.max(F.when(_given_id().isNotNull(), F.col("line_no"))).alias("last_id")
    )
    needed = F.col("last_end").isNull() | (F.col("line_no") > F.col("last_end")) | F.col("line_no").eqNullSafe(F.col("last_id"))
    return lines.join(last, "capture_id").filter(needed).select("capture_id", "line_no", "value")


def without_repeats(events: DataFrame) -> DataFrame:
    """The first of all events with one id and payload, by capture and line; events without id all stay."""
    place = F.struct("capture_id", "line_no")
    first = events.filter("event_id IS NOT NULL").groupBy("event_id", "payload").agg(F.min(place).alias("place"))
    known = first.select("place.capture_id", "place.line_no", "event_id", "payload")
    return known.unionByName(events.filter("event_id IS NULL").select(known.columns))
