"""Secrets in documents, found through an inverted index of trigrams.

Each rule is a regular expression.  The trigrams that any match must contain
follow from the expression, as alternatives of trigram sets.  An index maps the
trigrams that rules ask for to the documents holding them; a document is
searched with a rule only if one of the rule's alternatives is wholly in it.
Rules without such trigrams are run over every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the given group must be."""

    kind: str
    regex: str
    least: int = 1
    group: int = 0
    any_case: bool = False
    #: Expression that any text with an accepted match also matches, to skip others sooner.
    hint: str = ""


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16, hint=r"[0-9a-f]{16}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
#: The first rules; their spans do not change when others are added.
BASE_RULES = 3

_SMALL_SET = 8


def trigram_query(regex: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match of ``regex`` wholly contains.

    An empty set among them means that some match needs no trigram.
    """
    # each way through the expression so far: its trigrams, and the text that ends it
    ways = _follow({(frozenset(), "")}, regex_tree.parse(regex))
    sets = {trigrams for trigrams, _ in ways}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def _follow(ways: set, items) -> set:
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            ways = {_append(way, chr(value).lower()) for way in ways}
        elif name == "SUBPATTERN":
            ways = _follow(ways, value[3])
        elif name == "BRANCH":
            ways = set().union(*(_follow(ways, branch) for branch in value[1]))
        elif name == "IN" and len(value) <= _SMALL_SET and all(str(o) == "LITERAL" for o, _ in value):
            ways = {_append(way, chr(v).lower()) for way in ways for _, v in value}
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and all(str(o) == "LITERAL" for o, _ in value[2]):
            ways = ways | _follow(ways, value[2])
        else:
            if name == "MAX_REPEAT" and value[0] == 1:
                ways = _follow(ways, value[2])
            ways = {(trigrams, "") for trigrams, _ in ways}
    return ways


def _append(way: tuple[frozenset[str], str], letter: str) -> tuple[frozenset[str], str]:
    trigrams, end = way
    end += letter
    return (trigrams | {end[-3:]} if len(end) >= 3 else trigrams, end[-2:])


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row for each given trigram and document whose lower-cased text has it."""
    lowered = documents.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each document that has all trigrams of some alternative, the ``kinds`` to look for."""
    queries = [(rule.kind, n, t, len(s)) for rule in rules for n, s in enumerate(trigram_query(rule.regex)) for t in s]
    wanted = documents.sparkSession.createDataFrame(queries, "kind string, way int, trigram string, needed int")
    postings = trigram_postings(documents, sorted({q[2] for q in queries}))
    return (
        postings.join(F.broadcast(wanted), "trigram")  # a few rows per rule
        .groupBy("doc_id", "kind", "way", "needed")
        .agg(F.count("*").alias("found"))
        .where("found >= needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(rule: Rule, order: int) -> Column:
    """Spans of the rule's leftmost matches that are long enough, in code points."""
    regex = F.lit(("(?i)" if rule.any_case else "") + rule.regex)
    found = F.arrays_zip(
        F.split("text", regex, -1).alias("gap"),
        F.regexp_extract_all("text", regex, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", regex, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["gap"])
        end = start + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = F.coalesce(F.length(item["value"]) >= rule.least, F.lit(False))
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(found, start, step, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """The rows with ``secrets``: kind, start and end of every match, by start.

    Keeps all columns but one that is called like the new one, ``into``.  Matches of one kind do not overlap; starts and ends
    count code points, ends exclusive.  A null text has no secrets, and rows
    that share an id (or have none) are each searched by their own text.
    """
    indexed = tuple(rule for rule in rules if all(trigram_query(rule.regex)))
    found = candidates(documents, indexed).withColumnsRenamed({"doc_id": "_found_id", "kinds": "_kinds"})
    rows = documents.join(found.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("_found_id")), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    spans = []
    for order, rule in enumerate(rules):
        asked = F.array_contains("_kinds", rule.kind) if rule in indexed else F.lit(True)
        if rule.hint:
            asked = asked & F.col("text").rlike(rule.hint)
        spans.append(F.when(asked, _matches(rule, order)).otherwise(none))
    return rows.withColumn(into, F.array_sort(F.concat(*spans))).drop("_found_id", "_kinds")


def redact(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The rows with each secret in ``text`` replaced by ``mark``, overlapping ones together.

    A column ``n_chars`` follows the new text.
    """
    found = find_secrets(documents, into="_spans")

    def merge(spans: Column, span: Column) -> Column:
        last = F.element_at(spans, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        touches = span["start"] < last["end"]
        return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(F.concat(spans, F.array(own)))

    head = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
    found = found.withColumn("_spans", F.when(F.size("_spans") > 0, F.aggregate("_spans", head, merge)))
    # between the end of one span and the start of the next
    gaps = F.transform(
        "_spans",
        lambda s, i: F.substring(
            F.col("text"), s["end"] + 1, F.coalesce(F.get(F.col("_spans"), i + 1)["start"], F.length("text")) - s["end"]
        ),
    )
    found = found.withColumn("text", F.when(F.col("_spans").isNotNull(), F.array_join(gaps, mark)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return found.select(*documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds and all spans.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of that
    list for the base kinds alone, to compare scans made with other rules.
    """
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < BASE_RULES)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in RULES[:BASE_RULES]]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans")
    )
