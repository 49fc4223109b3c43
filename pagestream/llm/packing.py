"""Token sequences that keep every source's share in each stretch of the corpus.

Documents wait in one queue per source.  Deficit round-robin serves the queues
in rounds: a round credits each queue with its share of a window of tokens, and
a queue sends chunks while its credit lasts, the rest carrying over.  A queue
has therefore sent, after ``r`` rounds, exactly the chunks that end within
``r`` credits, so a chunk's round follows from its place in its queue.  Running
totals give that place, and all tasks lay out their chunks on their own, with
the deficits of all rounds before them.  The rounds, one after the other, form
one stream that is cut into sequences of fixed length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestream.llm.tables import read_table, written

SEQUENCE_TOKENS = 1024
#: Tokens that one round hands out over all sources.
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
#: Id that follows each document.
SEPARATOR_ID = 0
#: Tokens that stand for themselves in a text and have no merge rank.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Documents of a source whose places are counted together.
GROUP_ROWS = 20_000

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Longer white space would exceed the backtracking that the pattern is allowed.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    texts = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)
    spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # the last space belongs to the word that follows, if one does
            ends = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
            end = run.end() if ends else run.end() - 1
            parts += texts.encode_to_numpy(text[at : run.start()], allowed_special="all"), spaces.encode_to_numpy(text[run.start() : end])
            at = end
        return np.concatenate([*parts, texts.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def tokenized(documents: DataFrame, ranks_file: str) -> DataFrame:
    """``row``, ``doc_id``, ``source``, ``tokens`` and ``ids`` (16-bit, little-endian) of every document.

    The separator ends each document; a null text counts as empty.  The
    vocabulary must have at most 65,536 ids.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(ranks)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                counts, ids = [], []
                for text in pc.fill_null(part.column("text"), ""):
                    own = np.append(ids_of(text.as_py()), SEPARATOR_ID)
                    counts.append(len(own))
                    ids.append(own.astype("<u2").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), part.column("source"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["row", "doc_id", "source", "tokens", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    source = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    return documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", source, "text").mapInArrow(
        encode, f"row long, doc_id {kind}, source string, tokens long, ids binary"
    )


def _starts(rows: DataFrame, within: list[str], group: str, value: str, name: str) -> DataFrame:
    """One row per ``within`` and ``group``: the sum of ``value`` in the groups before it."""
    sums = rows.groupBy(*within, group).agg(F.sum(value).alias("own"))
    before = Window.partitionBy(*within).orderBy(group)
    return sums.select(*within, group, (F.sum("own").over(before) - F.col("own")).alias(name))


def queue_places(documents: DataFrame) -> DataFrame:
    """Add ``place``, how many tokens wait before the document in its source's queue.

    Queues are ordered by a hash, and counted in groups, so that a source with
    most of the corpus is spread over many tasks.
    """
    groups = max(1, documents.count() // GROUP_ROWS)
    rows = documents.withColumn("order", F.xxhash64("row"))
    low, width = -(1 << 63), (1 << 64) // groups + 1
    rows = rows.withColumn("group", F.floor((F.col("order").cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")) / F.lit(float(width))).cast("int"))
    before = Window.partitionBy("source", "group").orderBy("order", "row")
    starts = _starts(rows, ["source"], "group", "tokens", "group_start")
    own = F.sum("tokens").over(before) - F.col("tokens")
    return rows.join(starts, ["source", "group"]).withColumn("place", F.col("group_start") + own).drop("group", "group_start", "order")


def served(queues: DataFrame) -> DataFrame:
    """The runs of each document that one round sends: ``round``, ``start`` and ``length``.

    A round credits a source with its share of all tokens, so that every window
    has the corpus' own mixture and all queues run dry together.
    """
    totals = queues.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    total = queues.agg(F.sum("tokens")).first()[0] or 1
    chunk = F.explode(F.sequence(F.lit(0), F.expr(f"cast((tokens - 1) div {SEQUENCE_TOKENS} as int)")))
    chunks = queues.join(totals, "source").select("*", chunk.alias("chunk"))
    end = F.least((F.col("chunk") + 1).cast("long") * SEQUENCE_TOKENS, F.col("tokens"))
    credit = F.col("source_tokens") * (WINDOW_TOKENS / total)
    return (
        chunks.withColumn("end", end)
        .withColumn("round", F.ceil((F.col("place") + F.col("end")) / credit))
        .groupBy("row", "round", "source", "place", "tokens")
        .agg((F.min("chunk").cast("long") * SEQUENCE_TOKENS).alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start"))
    )


def _positions(runs: DataFrame) -> DataFrame:
    """Add ``position``, the tokens before the run in the stream of all rounds."""
    runs = runs.withColumn("span", F.expr("round div 4096"))
    spans = runs.groupBy("span").agg(F.sum("length").alias("own"))
    # one row per 4096 windows of tokens
    spans = spans.select("span", (F.sum("own").over(Window.orderBy("span")) - F.col("own")).alias("span_start"))
    rounds = _starts(runs, ["span"], "round", "length", "round_start").join(spans, "span")
    before = Window.partitionBy("span", "round").orderBy("source", "place", "row", "start")
    own = F.sum("length").over(before) - F.col("length")
    return runs.join(rounds, ["span", "round"]).withColumn("position", F.col("span_start") + F.col("round_start") + own)


def _piece(k: Column) -> Column:
    """The part of a run that lies in sequence ``k``."""
    first = F.greatest(k * SEQUENCE_TOKENS, F.col("position"))
    last = F.least((k + 1) * SEQUENCE_TOKENS, F.col("position") + F.col("length"))
    return F.struct(
        (F.col("start") + first - F.col("position")).alias("start"),
        (last - first).alias("length"),
        k.alias("sequence_id"),
        (first - k * SEQUENCE_TOKENS).alias("offset"),
    )


def pack(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Lay all tokens of all documents into full sequences; only the last may be shorter.

    Returns a row per piece of a document in a sequence: ``doc_id``, ``start``
    in its document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence and ``ids``, its token ids as 32-bit little-endian numbers.
    Null texts have the separator alone, a null source is a source of its own,
    and repeated rows are packed as often as they occur.
    """
    tokens = written(tokenized(documents, ranks_file), "tokens")
    runs = _positions(served(queue_places(tokens.select("row", "source", "tokens"))))
    last = F.expr(f"(position + length - 1) div {SEQUENCE_TOKENS}")
    pieces = runs.select("row", F.transform(F.sequence(F.expr(f"position div {SEQUENCE_TOKENS}"), last), _piece).alias("pieces"))
    pieces = pieces.groupBy("row").agg(F.flatten(F.collect_list("pieces")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                pieces = part.column("pieces")
                rows = pc.list_parent_indices(pieces)
                flat = pieces.flatten()
                ids = [np.frombuffer(x.as_buffer(), "<u2") for x in part.column("ids")]
                start, length = flat.field("start").to_numpy(), flat.field("length").to_numpy()
                own = [ids[r][s : s + n].astype("<u4").tobytes() for r, s, n in zip(rows.to_numpy(), start, length)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), *(flat.field(c) for c in ("start", "length")), part.column("tokens").take(rows)]
                    + [*(flat.field(c) for c in ("sequence_id", "offset")), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        tokens.join(pieces, "row")
        .select("doc_id", "tokens", "ids", "pieces")
        .mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )


def packed_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids.

    ``ranks_file`` holds the vocabulary as merge ranks; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read_table(spark, data_dir, "documents"), ranks_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
