"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are brought to templates: lower-case words, with numbers, names and units
replaced by a placeholder of their type.  Windows of five template words are
joined by hash with those of the benchmark.  A capitalised word that opens a
sentence may be a name or not, so its windows have a form for each.  A document holds a question if it
has most of the question's windows and, in some passage laid beside the
question, the same value always stands for the same one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.tables import read_table, written
from pagestream.llm.text_arrays import Block, blocks, lower_ascii, mix, prefix_hashes, shingles, span_hashes, word_spans

WINDOW_WORDS = 5
#: Share of a question's windows that a document must have.
LEAST_SHARE = 0.75

NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion trillion"
)
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur gbp percent degrees celsius fahrenheit kelvin "
    "volt volts watt watts joule joules newton newtons pascal hz khz mhz ghz kb mb gb tb mph kmh"
)

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?:;\n\"(")] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _hashes_of(words: str) -> np.ndarray:
    column = pa.array(words.split())
    found = []
    for block in blocks(column):
        found.append(span_hashes(prefix_hashes(block.data), block.starts[:-1], block.starts[1:]))
    return np.sort(np.concatenate(found))


_NUMBER_HASHES, _UNIT_HASHES = _hashes_of(NUMBER_WORDS), _hashes_of(UNITS)


def _is_in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def templates(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words of a block, the same with opening words as names, their own values, and how many precede each row.

    A number is a word that starts with a digit, or a number word; neighbouring
    ones are one, so that ``1,000`` and ``7`` are alike, and so is a unit after
    one, as in ``5 km`` and ``5km``.  A name is a capitalised word inside a
    sentence; one that opens a sentence may be.  A name of several words is one.
    """
    starts, ends, row_words = word_spans(block, _SEPARATORS)
    if not len(starts):
        return *[np.zeros(0, np.uint64)] * 3, row_words
    values = span_hashes(prefix_hashes(lower_ascii(block.data)), starts, ends)
    first, data = block.data[starts], np.append(block.data, np.uint8(0))
    sentence_ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[block.data])])
    previous_end = np.concatenate([[0], ends[:-1]])
    inside = sentence_ends[starts] == sentence_ends[previous_end]
    opening = row_words[:-1]
    inside[opening[opening < len(starts)]] = False
    second = data[starts + 1]
    capitalised = (first >= 65) & (first <= 90) & (second >= 97) & (second <= 122)
    number = ((first >= 48) & (first <= 57)) | _is_in(values, _NUMBER_HASHES)
    typed = np.where(_is_in(values, _UNIT_HASHES), _UNIT, values)
    typed = np.where(number, _NUMBER, typed)
    named = np.where(capitalised & (typed > _UNIT), _NAME, typed)
    words = np.where(inside, named, typed)
    repeated = np.zeros(len(words), bool)
    repeated[1:] = (number[1:] | (typed[1:] == _UNIT)) & number[:-1]
    repeated[1:] |= inside[1:] & (named[1:] == _NAME) & (named[:-1] == _NAME)
    repeated[opening[opening < len(starts)]] = False
    kept = ~repeated
    before = np.concatenate([[0], np.cumsum(kept)])
    run = np.cumsum(kept) - 1
    joined = np.zeros(int(before[-1]), np.uint64)
    np.add.at(joined, run, mix(values + np.arange(len(values), dtype=np.uint64) - np.flatnonzero(kept)[run].astype(np.uint64)))
    return words[kept], named[kept], joined, before[row_words]


def _windows(block: Block, wanted: np.ndarray | None) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """Row, hash, form, place in the row and placeholder values of the windows, those whose form has a bit in ``wanted`` if given.

    The form is the hash itself, and again the hash with opening words as names
    where that differs.  Windows that are all placeholders say nothing and are
    left out.
    """
    words, named, values, row_words = templates(block)
    hashes, offsets = shingles(words, row_words, WINDOW_WORDS)
    for typed in (words, named):
        forms = hashes if typed is words else shingles(named, row_words, WINDOW_WORDS)[0]
        chosen = np.ones(len(forms), bool) if wanted is None else wanted[forms >> _BIT_SHIFT]
        chosen = np.flatnonzero(chosen if typed is words else chosen & (forms != hashes))
        rows = np.searchsorted(offsets, chosen, side="right") - 1
        for at, row in zip(chosen, rows):
            place = int(at - offsets[row])
            start = row_words[row] + place
            end = min(start + WINDOW_WORDS, row_words[row + 1])
            is_slot = typed[start:end] <= _UNIT
            if not is_slot.all():
                window, form = (int(h[at].astype(np.int64)) for h in (hashes, forms))
                yield block.first + int(row), window, form, place, values[start:end][is_slot].astype(np.int64).tolist()


_BITS = 24
_BIT_SHIFT = np.uint64(64 - _BITS)


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id``, ``window`` (hash), ``form``, ``place`` and ``slots`` of the windows of ``id`` and ``text``.

    A text shorter than a window is one window; an empty or null text has none.
    Places count words, from a number of each text's own, so that different
    texts of one id lie far apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found = list(_windows(block, wanted))
                rows, hashes, forms, places, slots = zip(*found) if found else [()] * 5
                own = pa.array(rows, pa.int64())
                place = pc.add(batch.column("first").take(own), pa.array(places, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(own), pa.array(hashes, pa.int64()), pa.array(forms, pa.int64()), place, pa.array(slots, pa.list_(pa.int64()))],
                    names=["id", "window", "form", "place", "slots"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    texts = texts.withColumn("first", F.shiftright(F.xxhash64("text"), 2))
    return texts.mapInArrow(run, f"id {kind}, window long, form long, place long, slots array<long>")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A table of 2**24 flags, set where some window's form begins with that number."""
    head = F.shiftrightunsigned("form", 64 - _BITS)
    maps = windows.groupBy(F.bitmap_bucket_number(head).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(head)).alias("bits"))
    flags = np.zeros((1 << _BITS) + (1 << 15), bool)
    # at most 513 rows of 4 KB
    for row in maps.collect():
        # buckets count from 1 and hold 32,768 numbers; 0 stands for the number 0
        start = max(0, (row.bucket - 1) * 32768 + 1) if row.bucket else 0
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little").astype(bool)
        flags[start : start + len(bits)] |= bits
    return flags


def follows(asked: list[dict], found: list[dict]) -> bool:
    """Whether some passage has a question's windows with values that follow from the question's.

    Both lists hold ``window``, ``form``, ``place`` and ``slots``.  The question
    is laid beside the document wherever a form of theirs meets, and each of its
    windows takes the nearest equal one.  Either most windows must agree on
    what each value stands for, or few values may stand for several.
    """
    places: dict[int, dict[int, list[int]]] = {}
    for w in found:
        places.setdefault(w["form"], {})[w["place"]] = w["slots"]
    ordered = {form: sorted(own) for form, own in places.items()}
    windows = len({w["window"] for w in asked})
    # the form with names comes second, for where it is nearer
    asked = sorted((w for w in asked if w["form"] in places), key=lambda w: w["form"] != w["window"])
    reach = max(w["place"] for w in asked) - min(w["place"] for w in asked) + WINDOW_WORDS
    shifts = Counter(place - w["place"] for w in asked for place in ordered[w["form"]])
    for shift, _ in shifts.most_common():
        best: dict[int, tuple[int, dict, int]] = {}
        for w in asked:
            own, at = ordered[w["form"]], w["place"] + shift
            k = bisect_left(own, at)
            distance, nearest = min((abs(place - at), place) for place in own[max(0, k - 1) : k + 1])
            if w["place"] not in best or distance < best[w["place"]][0]:
                best[w["place"]] = distance, w, nearest
        met = [(w["window"], distance < reach, list(zip(w["slots"], places[w["form"]][nearest]))) for distance, w, nearest in best.values()]
        votes = Counter(pair for _, near, pairs in met if near for pair in pairs)
        meaning = {value: other for (value, other), _ in reversed(votes.most_common())}
        agreeing = {window for window, near, pairs in met if near and all(meaning[value] == other for value, other in pairs)}
        pairs = {pair for *_, own in met for pair in own}
        if len(agreeing) >= LEAST_SHARE * windows or len(pairs) * LEAST_SHARE <= max(1, len({value for value, _ in pairs})):
            return True
    return False


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of its windows, for each question that a document holds.

    Items without text or of placeholders only are never found; documents
    without an id are left out, and rows that share one count as one document.
    """
    items = written(template_windows(benchmark.select(F.col("item_id").alias("id"), "text")), "benchmark_windows").withColumnRenamed("id", "item_id")
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    hits = written(template_windows(texts, _bitmap(items)), "document_windows").withColumnRenamed("id", "doc_id")
    sizes = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))
    shared = (
        hits.select("doc_id", "form")
        .distinct()
        .join(items.select("item_id", "window", "form").distinct(), "form")
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("window").alias("shared"))
        .join(sizes, "item_id")
        .withColumn("share", F.col("shared") / F.col("windows"))
        .where(F.col("share") >= LEAST_SHARE)
        .select("doc_id", "item_id", "share")
    )
    window = F.collect_list(F.struct("window", "form", "place", "slots"))
    # questions are few beside documents
    asked = F.broadcast(items.groupBy("item_id").agg(window.alias("asked")))
    pairs = shared.join(hits.groupBy("doc_id").agg(window.alias("found")), "doc_id").join(asked, "item_id")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = zip(batch.column("asked"), batch.column("found"))
            yield batch.select(["doc_id", "item_id", "share"]).filter(pa.array([follows(a.as_py(), f.as_py()) for a, f in lists], pa.bool_()))

    return pairs.select("doc_id", "item_id", "share", "asked", "found").mapInArrow(check, shared.schema)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows that hold no benchmark question."""
    return documents.join(leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in the documents, to be taken out before training."""
    return leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
