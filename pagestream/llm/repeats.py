"""Long byte strings that occur more than once, removed wherever they occur.

Suffixes are sampled: of the starts in each 200-byte string, the one whose next
64 bytes hash lowest is its anchor, so equal strings have their anchors in the
same place.  Sorting the anchors brings repeated text together.  The remaining
suffixes are induced from their anchor: only where an anchor's surroundings
differ between its occurrences are the strings that start before it compared
themselves.  Spark sorts and spills the anchors, so no task holds a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.tables import read_table, written
from pagestream.llm.text_arrays import Block, blocks, mix, prefix_hashes, span_hashes

#: A string of this many bytes that starts in two places is a repeat.
REPEAT_BYTES = 200
ANCHOR_BYTES = 64
#: Anchors of one text that are looked at together, unless they are more.
_HELD_ROWS = 50_000
#: Surroundings of one anchor that are compared in one task.
CROWDED_ROWS = 4096

_STARTS = REPEAT_BYTES - ANCHOR_BYTES + 1


def _lowest(values: np.ndarray) -> np.ndarray:
    """The minimum of each ``_STARTS`` neighbours."""
    count = len(values) - _STARTS + 1
    padded = np.full(-(-len(values) // _STARTS) * _STARTS, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    parts = padded.reshape(-1, _STARTS)
    to_end = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    from_start = np.minimum.accumulate(parts, axis=1).reshape(-1)
    return np.minimum(to_end[:count], from_start[_STARTS - 1 : _STARTS - 1 + count])


def _anchors(block: Block) -> tuple[np.ndarray, ...]:
    """Row, anchor hash, hash of its surroundings, first string start in the row and number of starts.

    The strings from ``start`` to ``start + count - 1`` share the anchor; its
    surroundings are the bytes that they cover.
    """
    data, ends = block.data, block.starts[1:]
    if len(data) < REPEAT_BYTES:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    prefix = prefix_hashes(data)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    cores = span_hashes(prefix, places, places + ANCHOR_BYTES)
    # the place breaks ties, alike in equal strings
    bits = np.uint64(int(len(data)).bit_length())
    lowest = _lowest((cores >> bits << bits) | places.astype(np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))
    starts = np.arange(len(lowest))
    rows = np.searchsorted(ends, starts, side="right")
    inside = starts + REPEAT_BYTES <= ends[rows]
    starts, rows, anchor = starts[inside], rows[inside], lowest[inside].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (rows[1:] != rows[:-1])])) if len(starts) else starts
    counts = np.diff(np.append(first, len(starts)))
    start, anchor, rows = starts[first], anchor[first], rows[first]
    around = mix(span_hashes(prefix, start, start + counts + REPEAT_BYTES - 1) + (anchor - start).astype(np.uint64))
    return rows, cores[anchor].view(np.int64), around.view(np.int64), start - block.starts[rows], counts


def _sampled(documents: DataFrame) -> DataFrame:
    """``anchor``, ``around``, ``doc_id``, ``version`` and ``place`` (start * 256 + count) of all anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                rows, anchor, around, start, counts = _anchors(block)
                own = pa.array(rows + block.first)
                ids = batch.column("doc_id").take(own), batch.column("version").take(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(around), *ids, pa.array(start * 256 + counts)],
                    names=["anchor", "around", "doc_id", "version", "place"],
                )

    return documents.mapInArrow(run, "anchor long, around long, doc_id long, version long, place long")


def _repeated(anchors: DataFrame) -> DataFrame:
    """The anchors that occur again: ``whole`` where their surroundings do too.

    Others have ``whole`` false: their strings must be compared.  So must those
    of one occurrence of each repeated surroundings, for the others' sake.
    """

    def judge(rows: np.ndarray, before: tuple | None, cut: bool) -> Iterator[pa.RecordBatch]:
        anchor, around = rows[0], rows[1]
        same = (anchor[1:] == anchor[:-1]) & (around[1:] == around[:-1])
        follows = np.concatenate([[before == (anchor[0], around[0])], same])
        whole = follows | np.append(same, False)
        group = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))
        # several surroundings of one anchor, or a group too long to see its end
        several = np.bincount(group, ~follows)[group] > 1
        if before is not None:
            several |= (anchor == anchor[0]) & (before[0] == anchor[0])
        if cut:
            several |= anchor == anchor[-1]
            whole[-1] = several[-1] = False
        for chosen, flag in ((whole, True), (several & ~follows, False)):
            if chosen.any():
                kept = rows[:, chosen]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept[i]) for i in (0, 2, 3, 4)] + [pa.array(np.full(kept.shape[1], flag))],
                    names=["anchor", "doc_id", "version", "place", "whole"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = np.zeros((5, 0), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(5)])], 1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))
            if rows.shape[1] - last > _HELD_ROWS:
                # all but the last row, which comes again with the next ones
                yield from judge(rows, before, True)
                before, held = (rows[0, -2], rows[1, -2]), rows[:, -1:]
            elif last:
                yield from judge(rows[:, :last], before, False)
                held, before = rows[:, last:], None
            else:
                held = rows
        if held.shape[1]:
            yield from judge(held, before, False)

    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor", "around")
    return ordered.mapInArrow(run, "anchor long, doc_id long, version long, place long, whole boolean")


def _surroundings(documents: DataFrame, unclear: DataFrame) -> DataFrame:
    """The bytes around each anchor whose strings must be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int, int, bytes]] = []
            ids = batch.column("doc_id").to_pylist(), batch.column("version").to_pylist()
            for doc_id, version, text, anchors in zip(*ids, batch.column("text"), batch.column("anchors").to_pylist()):
                data = text.as_buffer().to_pybytes()
                for a in anchors:
                    start, count = divmod(a["place"], 256)
                    found.append((a["anchor"], doc_id, version, a["place"], data[start : start + count + REPEAT_BYTES - 1]))
            columns = list(zip(*found)) or [()] * 5
            types = *[pa.int64()] * 4, pa.binary()
            names = ["anchor", "doc_id", "version", "place", "data"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    lists = unclear.groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "place")).alias("anchors"))
    rows = documents.join(lists.hint("shuffle_hash"), ["doc_id", "version"]).select("doc_id", "version", "text", "anchors")
    return rows.mapInArrow(run, "anchor long, doc_id long, version long, place long, data binary")


def _strings(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Row, hash and ``doc_id``, ``version`` and ``start`` of every string in some surroundings, in order."""
    table = pa.Table.from_batches(batches).combine_chunks()
    pieces = [np.frombuffer(d.as_buffer(), np.uint8) for d in table["data"].combine_chunks()]
    sizes = np.array([len(p) for p in pieces])
    counts = sizes - REPEAT_BYTES + 1
    own = np.repeat(np.arange(len(sizes)), counts)
    lag = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[own] + lag
    hashes = span_hashes(prefix_hashes(np.concatenate(pieces)), at, at + REPEAT_BYTES)
    doc_id, version, place = (table[c].to_numpy()[own] for c in ("doc_id", "version", "place"))
    return own, hashes, {"doc_id": doc_id, "version": version, "start": place // 256 + lag}


def _induced(surroundings: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``end`` of the bytes that repeated strings cover.

    The strings around an anchor are compared in one task.  Where an anchor has
    very many surroundings, as a short footer on many pages does, each string
    becomes a row, and Spark finds those that occur again.
    """

    def spans(own: dict[str, np.ndarray], end: np.ndarray, string: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in own.values()), pa.array(end), string], names=[*own, "end", "string"])

    def compare(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        own, hashes, places = _strings(batches)
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = np.zeros(len(own), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        chosen = np.flatnonzero(again)
        breaks = (np.diff(chosen) != 1) | (np.diff(own[chosen]) != 0)
        first, last = chosen[np.append(True, breaks)[: len(chosen)]], chosen[np.append(breaks, True)[: len(chosen)]]
        return spans({name: c[first] for name, c in places.items()}, places["start"][last] + REPEAT_BYTES, pa.nulls(len(first), pa.int64()))

    def listed(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hashes, places = _strings([batch])
            yield spans(places, places["start"] + REPEAT_BYTES, pa.array(hashes.view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # whole groups to compare, and the group that may go on; ``crowded`` is the anchor of one that is listed
        ended: list[pa.RecordBatch] = []
        tail: list[pa.RecordBatch] = []
        crowded = None
        for batch in batches:
            anchor = batch.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            going_on = int(np.searchsorted(anchor, crowded, side="right")) if crowded is not None else 0
            if going_on:
                yield from listed([batch.slice(0, going_on)])
            if tail and (last or tail[-1].column("anchor")[-1].as_py() != anchor[-1]):
                ended, tail = ended + tail, []
            if last > going_on:
                ended.append(batch.slice(going_on, last - going_on))
            if max(last, going_on) < len(batch):
                tail.append(batch.slice(last))
            if sum(map(len, tail)) > CROWDED_ROWS:
                yield from listed(tail)
                tail, crowded = [], anchor[-1]
            if sum(map(len, ended)) >= CROWDED_ROWS:
                yield compare(ended)
                ended = []
        if ended or tail:
            yield compare(ended + tail)

    ordered = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    found = written(ordered.mapInArrow(run, "doc_id long, version long, start long, end long, string long"), "induced_spans")
    strings = found.where("string is not null")
    again = strings.groupBy("string").agg(F.count("*").alias("places")).where("places > 1")
    return found.where("string is null").union(strings.join(again, "string", "left_semi").select(found.columns)).drop("string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """Each document without the bytes of repeated strings.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept``, the other bytes joined.  Repeats never cross documents; they
    count within one, also where they overlap, and all are found in the text as
    given.  A null text is empty.  ``doc_id`` must be a number; rows without one
    are left out, and rows that share one are each a document of their own.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # tells the texts of rows that share an id apart
    texts = texts.withColumn("version", F.hash("text").cast("long"))
    found = written(_repeated(_sampled(texts)), "repeated_anchors")
    data = texts.withColumn("text", F.col("text").cast("binary"))
    start = F.expr("place div 256")
    whole = found.where("whole").select("doc_id", "version", start.alias("start"), (start + F.col("place") % 256 + REPEAT_BYTES - 1).alias("end"))
    covered = whole.union(_induced(_surroundings(data, found.where("not whole"))))
    spans = covered.groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_buffer().to_pybytes()
                kept, at, removed, runs, end = [], 0, 0, 0, -1
                for span in sorted(own or (), key=lambda s: s["start"]):
                    runs += span["start"] > end
                    if span["start"] > at:
                        kept.append(data[at : span["start"]])
                    removed += max(0, span["end"] - max(at, span["start"]))
                    at = end = max(at, span["end"])
                rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
            columns = list(zip(*rows)) or [()] * 4
            types = pa.int64(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    rows = data.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeated text covers, and a digest of what is left."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
