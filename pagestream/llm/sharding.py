"""Shards of documents along a Hilbert curve over their metadata.

Language, source and text size are each cut into sixteen ranges of about
equal row counts.  The Hilbert curve visits the resulting cells so that
neighbours on the curve are close in every dimension; runs of the curve
therefore hold few languages, few sources and a narrow band of sizes, and a
reader's filter on any of them skips most files.  Languages and sources are
looked up by their whole name, so they are ordered by a hash of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestream.llm.tables import read_table, written

SHARDS = 16
#: Ranges per dimension, as bits.
CELL_BITS = 4
#: Rows that are numbered together; a cell with more is split by a hash of the id.
GROUP_ROWS = 20_000

_AXES = ("x0", "x1", "x2")


def _cells(rows: DataFrame) -> DataFrame:
    """Replace the measures in ``x0``, ``x1`` and ``x2`` by the number of their range."""
    count = 1 << CELL_BITS
    shares = [k / count for k in range(1, count)]
    cuts = rows.agg(*(F.percentile_approx(x, shares).alias(x) for x in _AXES)).first()
    return rows.withColumns(
        {x: sum(((F.col(x) > cut).cast("int") for cut in sorted(set(cuts[x] or ()))), F.lit(0)) for x in _AXES}
    )


def hilbert_index(cells: DataFrame) -> DataFrame:
    """Add ``curve``, the place of cell ``(x0, x1, x2)`` on the Hilbert curve.

    The coordinates are turned bit by bit, from the highest, into those of the
    sub-cube's own orientation, then Gray-coded and interleaved.
    """
    steps = F.array(*(F.struct(F.lit(1 << bit).alias("high"), F.lit(i).alias("axis")) for bit in range(CELL_BITS - 1, 0, -1) for i in range(3)))

    def turned(h: Column, step: Column) -> Column:
        own, low = h[step["axis"]], step["high"] - 1
        is_set = own.bitwiseAND(step["high"]) != 0
        swap = F.when(is_set, 0).otherwise(h[0].bitwiseXOR(own).bitwiseAND(low))
        flip = F.when(is_set, low).otherwise(swap)
        return F.transform(
            h, lambda v, i: F.when(i == 0, v.bitwiseXOR(flip)).when(i == step["axis"], v.bitwiseXOR(swap)).otherwise(v)
        )

    h = F.aggregate(steps, F.array(*(F.col(x).cast("int") for x in _AXES)), turned)
    gray = F.transform(h, lambda v, i: F.aggregate(F.slice(h, 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))
    bits = F.sequence(F.lit(CELL_BITS - 1), F.lit(0))

    def interleaved(g: Column) -> Column:
        """The bits of the coordinates in turn; each set bit of the last one inverts all bits below it."""
        start = F.struct(F.lit(0).alias("index"), F.lit(0).alias("inverted"))

        def add(state: Column, bit: Column) -> Column:
            ones = [F.getbit(g[i], bit).cast("int").bitwiseXOR(state["inverted"]) for i in range(3)]
            index = state["index"] * 8 + ones[0] * 4 + ones[1] * 2 + ones[2]
            inverted = state["inverted"].bitwiseXOR(F.getbit(g[2], bit).cast("int"))
            return F.struct(index.alias("index"), inverted.alias("inverted"))

        return F.aggregate(bits, start, add, lambda state: state["index"])

    return cells.withColumn("gray", gray).withColumn("curve", F.coalesce(interleaved(F.col("gray")), F.lit(0))).drop("gray")


def hilbert_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal every row to a shard, in curve order, with row counts at most one apart.

    Returns ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``curve``, ``shard`` and ``slot``, the place in the shard.  Null texts count
    as empty, null is a language and a source of its own, repeated rows each get
    a slot of their own, and an empty table has no shards.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("lang").alias("x0"),
            F.xxhash64("source").alias("x1"),
            F.octet_length(text).cast("long").alias("x2"),
        ),
        "shard_rows",
    )
    rows = _cells(rows)
    cells = hilbert_index(rows.groupBy(*_AXES).agg(F.count("*").alias("cell_rows")))
    cells = cells.select(*_AXES, "curve", F.ceil(F.col("cell_rows") / GROUP_ROWS).alias("parts"))
    # one row per cell, 4096 at most
    rows = rows.join(F.broadcast(cells), list(_AXES)).withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)"))
    groups = rows.groupBy("curve", "part").agg(F.count("*").alias("group_rows"))
    # one row per cell and GROUP_ROWS documents
    before = Window.orderBy("curve", "part")
    groups = groups.select(
        "curve",
        "part",
        (F.sum("group_rows").over(before) - F.col("group_rows")).alias("rows_before"),
        F.sum("group_rows").over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    own = Window.partitionBy("curve", "part").orderBy("doc_id", "text_crc32")
    place = F.col("rows_before") + F.row_number().over(own) - 1
    ranked = rows.join(groups, ["curve", "part"]).withColumn("place", place)
    shard = F.expr(f"place * {shards} div total")
    return ranked.withColumn("shard", shard.cast("int")).select(
        "doc_id",
        "size",
        "text_crc32",
        "curve",
        "shard",
        F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, row counts near equal, for files that filters can skip."""
    return hilbert_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
