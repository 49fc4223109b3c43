"""Passages that repeat themselves back to back, such as looping text.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are
equal), at least three periods and 24 words long, that no neighbouring word
extends.  Runs are found with a dictionary of basic factors: every stretch of
``1, 2, 4, ...`` words gets a name, made from the names of its two halves, and
equal stretches share it.  Inside twice its own length, a stretch can only
recur at even steps, and that step is the smallest period of the text between.
Neighbouring words with the same step form one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagestream.llm.text_arrays import Block, blocks, mix, prefix_hashes, span_hashes, word_spans

#: Fewer words than this do not count as a run.
LEAST_WORDS = 24
#: A run holds its period at least this often; the search relies on three.
LEAST_PERIODS = 3
#: Bytes of text searched at once; each takes about a hundred bytes of memory.
BLOCK_BYTES = 256 << 10

_FIELDS = ("start", "length", "period")
_RUNS = pa.struct([(name, pa.int64()) for name in _FIELDS])


def find_runs(words: np.ndarray, row_words: np.ndarray) -> np.ndarray:
    """First word, length and period of every run, one row each, in order.

    ``words`` are 64-bit word hashes, and row ``i`` holds the words from
    ``row_words[i]`` to ``row_words[i + 1]``.  No run crosses rows.  The
    longest stretch named is half as long as the longest row; stretches that
    occur once in their row are not followed further.
    """
    counts = np.diff(row_words)
    row_end = np.repeat(row_words[1:], counts)
    names = mix(words ^ mix(np.repeat(np.arange(1, len(counts) + 1, dtype=np.uint64), counts)))
    at = np.arange(len(words))
    found = [np.zeros((0, 3), np.int64)]
    size = 1
    while len(at):
        by_name = at[np.argsort(names[at], kind="stable")]
        equal = names[by_name[1:]] == names[by_name[:-1]]
        step = np.zeros(len(words) + 1, np.int64)
        step[by_name[:-1][equal]] = (by_name[1:] - by_name[:-1])[equal]
        recurs = step > 0
        recurs[by_name[1:][equal]] = True

        step[step > size] = 0
        change = np.flatnonzero(np.diff(step, prepend=0))
        first, end = change[:-1], change[1:]
        period = step[first]
        first, end, period = first[period > 0], end[period > 0], period[period > 0]
        length = end - 1 - first + size + period
        long_enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([first, length, period], 1)[long_enough])

        at = at[recurs[at]]
        at = at[at + 2 * size <= row_end[at]]
        at = at[recurs[at + size]]
        joined = mix(names[at] * np.uint64(0x9E3779B97F4A7C15) + names[at + size])
        names = np.zeros(len(words), np.uint64)
        names[at] = joined
        size *= 2
    runs = np.concatenate(found)
    return np.unique(runs[np.lexsort((runs[:, 2], runs[:, 0]))], axis=0)


def _joined(block: Block, starts: np.ndarray, ends: np.ndarray, row_words: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    row = np.repeat(np.arange(len(block)), np.diff(row_words))[kept]
    starts, ends = starts[kept], ends[kept]
    # every word but the first of a row brings the byte before it along
    space = np.diff(row, prepend=-1) == 0
    lengths = ends - starts + space
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    text = block.data[np.repeat(starts - space - offsets[:-1], lengths) + np.arange(offsets[-1])]
    text[offsets[:-1][space]] = 0x20
    row_offsets = offsets[np.searchsorted(row, np.arange(len(block) + 1))]
    buffers = pa.py_buffer(row_offsets.astype(np.int64)), pa.py_buffer(text)
    return pa.LargeStringArray.from_buffers(len(block), *buffers).cast(pa.string())


def _runs_of_block(block: Block) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and the text without their repeats."""
    starts, ends, row_words = word_spans(block)
    runs = find_runs(span_hashes(prefix_hashes(block.data), starts, ends), row_words)
    bounds = np.searchsorted(runs[:, 0], row_words)
    inside = np.zeros(len(starts) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    text = _joined(block, starts, ends, row_words, np.cumsum(inside)[:-1] == 0)
    runs[:, 0] -= np.repeat(row_words[:-1], np.diff(bounds))
    values = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], names=list(_FIELDS))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), text


def without_loops(documents: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text, and ``text`` with one period of each.

    A run gives its first word, numbered from 0, its length and its period in
    words.  Words are what ASCII white space separates; the text that is left
    has one space between them.  Every row is a document of its own, repeated
    rows too.  Null and empty texts have no runs and an empty text; other
    columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                ids = batch.column("doc_id").slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([ids, *_runs_of_block(block)], names=["doc_id", "runs", "text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs {runs}, text string")


def document_loops(documents: DataFrame) -> DataFrame:
    """One row per document with its number of runs, the strongest run, and digests of the result.

    The strongest run repeats its period most often; of equal ones, the first.
    ``exponent_milli`` is how often, in thousandths.  ``runs_sha256`` covers the
    lines ``start,length,period`` of all runs, ``collapsed_sha256`` the text
    without their repeats.
    """
    stronger = F.expr(
        """array_sort(runs, (a, b) -> CASE
            WHEN a.length * b.period > b.length * a.period THEN -1
            WHEN a.length * b.period < b.length * a.period THEN 1
            WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1
            WHEN a.period < b.period THEN -1 WHEN a.period > b.period THEN 1 ELSE 0 END)"""
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        without_loops(documents)
        .withColumn("best", F.get(stronger, F.lit(0)))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
