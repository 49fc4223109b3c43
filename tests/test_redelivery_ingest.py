"""Each event is stored once, however its copies are split over batches."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pagestream import schemas, session
from pagestream.streaming import batches, ingest, redeliveries

START = dt.datetime(2024, 3, 5, 10, tzinfo=dt.timezone.utc)


def body(number):
    """An event made up for the test."""
    return json.dumps(
        {
            "meta": {"domain": "a.example", "dt": "2024-03-01T00:00:00Z", "uri": f"https://a.example/{number}"},
            "page_id": number, "page_title": "t", "performer": {"user_text": "u", "user_is_bot": False},
        }
    ).encode()


# message, partition and minute of arrival: chains of copies, a break of exactly an hour, and of more
DELIVERIES = [
    (1, 0, 0), (1, 1, 30), (1, 0, 80), (1, 1, 141), (2, 0, 5), (2, 1, 65), (3, 1, 10), (3, 0, 71), (4, 0, 90), (4, 1, 90),
    (5, 1, 150), (None, 0, 20), (None, 1, 40), *[(6, m % 2, 100 + m) for m in range(30)], (7, 0, 170), (7, 1, 171),
]


def expected():
    last, out = {}, []
    for number, partition, minute in sorted(DELIVERIES, key=lambda d: (d[2], d[1])):
        if number is not None and (number not in last or minute - last[number] > 60):
            out.append((number, partition, minute))
        last[number] = minute
    return sorted(out)


@pytest.mark.parametrize("order", ["by_time", "by_partition"])
def test_copies_in_any_batches_are_stored_once(spark, tmp_path, monkeypatch, order):
    session.prepare(spark)
    root = str(tmp_path)
    rows = sorted(DELIVERIES, key=(lambda d: (d[2], d[1])) if order == "by_time" else (lambda d: (d[1], d[2])))
    rows = [(None, b"broken" if n is None else body(n), "t", p, m, START + dt.timedelta(minutes=m), 0) for n, p, m in rows]
    real = batches.ReplacedTable._write

    def stop(*_):
        raise InterruptedError("stopped for the test")

    for number, first in enumerate(range(0, len(rows), 24)):
        batch = spark.createDataFrame(rows[first : first + 24], schemas.FEED_MESSAGE).coalesce(1)
        handler = redeliveries.IngestOnceBatch(root, (0, 1))
        monkeypatch.setattr(batches.ReplacedTable, "_write", stop)
        with pytest.raises(InterruptedError):
            handler(batch, number)
        monkeypatch.setattr(batches.ReplacedTable, "_write", real)
        handler(batch, number)
    handler.end(spark)
    handler(batch, number)
    stored = ingest.page_creates(spark, root).select("page_id", "partition", "offset").collect()
    assert sorted(map(tuple, stored)) == expected()
    assert ingest.quarantine(spark, root).count() == 2
    # what is left of the last hour: one digest each of messages 1, 5, 6 and 7
    assert handler.copies.rows(spark).filter("NOT waiting").count() == handler.copies.rows(spark).count() == 4
