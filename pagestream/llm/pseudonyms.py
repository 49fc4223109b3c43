"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Each value is permuted within all values of its format by a Feistel network
under a secret key: a card number becomes another valid card number, a date
another date.  The same value has the same pseudonym in every document, so
records stay linked, and the holder of the key can turn pseudonyms back.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pagestream.llm.tables import read_table

ROUNDS = 8

_MONTHS = [
    names.split()
    for names in (
        "january february march april may june july august september october november december",
        "jan feb mar apr may jun jul aug sep oct nov dec",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "januar februar märz april mai juni juli august september oktober november dezember",
    )
]
_MONTH = f"(?i:{'|'.join(sorted({name for names in _MONTHS for name in names}, key=len, reverse=True))})"
_DAY_OF_MONTH = r"(?P<d>\d\d?)(?P<th>st|nd|rd|th)?"
# A date that can be read in two orders has the first.  Versions and sections are
# written like dates with dots and a short year, so those are left alone.
_DATES = [
    r"(?P<y>\d{4})(?P<by>[-/.])(?P<m>\d\d?)(?P=by)(?P<d>\d\d?)",
    r"(?P<d>\d\d?)(?P<by>[-/.])(?P<m>\d\d?)(?P=by)(?P<y>\d{4}|(?<!\.)\d\d)",
    r"(?P<m>\d\d?)(?P<by>[-/.])(?P<d>\d\d?)(?P=by)(?P<y>\d{4}|(?<!\.)\d\d)",
    rf"{_DAY_OF_MONTH}(?:\.? | de | of |-)(?P<m>{_MONTH})(?:[.,]? | de |-)(?P<y>\d{{4}})",
    rf"(?P<m>{_MONTH})\.? {_DAY_OF_MONTH},? (?P<y>\d{{4}})",
]
_COUNTRY = r"(?>1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# The kinds of value that can start at one place, the more certain first.  Cards
# and phones beside other digits may end after any group, usual lengths first.
# Ten digits in one run are a phone number, unless three zeros show a round count.
_VALUES = [
    (kind, re.compile(rf"(?:{pattern})(?!(?!T\d\d:)\w|\.\d)"))
    for kind, pattern in [
        ("address", r"\d{1,3}(?:\.\d{1,3}){3}"),
        *(("day", pattern) for pattern in _DATES),
        ("security", r"\d{3}-\d\d-\d{4}"),
        ("card", r"\d{13,19}"),
        ("card", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}"),
        ("card", r"\d{4}([ -])\d{6}\1\d{4,5}"),
        ("phone", r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
        *(("phone", rf"\+{_COUNTRY}(?:[ .()/-]{{0,2}}\d){{{n}}}") for n in (10, 9, 11, 8, 12, 7)),
        ("phone", r"(?:1?[2-9]\d{9}|0\d{9,10})(?<!000)"),
        *(("card", rf"\d(?:[ -]?\d){{{n - 1}}}") for n in (16, 15, 14, 13, 19, 18, 17)),
    ]
]
_START = re.compile(rf"(?<![\w.])(?:[+(]?\d|{_MONTH}\.? \d)")
_MAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?=@[\w-]+\.[\w.-]+)")
KINDS = ("address", "day", "security", "card", "phone", "mail")

_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 73049
_LETTERS = "0123456789abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Another number below ``size``: a keyed permutation, or its inverse.

    The halves of the number are shifted by hashes of each other in turn.
    Results beyond ``size`` are permuted again until one is inside.
    """
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
            from_left = step % 2
            seed = f"{kind}:{size}:{step}:{left if from_left else right}".encode()
            shift = int.from_bytes(blake2b(seed, key=key, digest_size=16).digest())
            shift = -shift if back else shift
            if from_left:
                right = (right + shift) % side
            else:
                left = (left + shift) % side
        value = left * side + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """The text ``shape`` with its digits replaced in order."""
    own = iter(digits)
    return "".join(next(own) if c.isdigit() else c for c in shape)


def _day_in(value: str) -> tuple[int, tuple, re.Match] | None:
    """A date's number, its format and its parts, or None if there is no such day."""
    for order, pattern in enumerate(_DATES):
        match = re.fullmatch(pattern, value)
        if not match:
            continue
        year, month, names = int(match["y"]), match["m"].lower(), None
        if not month.isdigit():
            names = next(k for k, own in enumerate(_MONTHS) if month in own)
            month = _MONTHS[names].index(month) + 1
        if len(match["y"]) == 2:
            year += 1900 if year >= 50 else 2000
        try:
            day = date(year, int(month), int(match["d"])).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            return day, (order, names), match
    return None


def _other_day(value: str, key: bytes, back: bool) -> str | None:
    """Another date, written in the same way."""
    found = _day_in(value)
    if found is None:
        return None
    day, style, match = found
    while True:
        day = permute(day, _DAYS, key, "day", back)
        own = date.fromordinal(_FIRST_DAY + day)
        fields = {"y": str(own.year)[-len(match["y"]) :], "m": str(own.month).zfill(len(match["m"])), "d": str(own.day).zfill(len(match["d"]))}
        if style[1] is not None:
            name = _MONTHS[style[1]][own.month - 1]
            fields["m"] = name.upper() if match["m"].isupper() else name.title() if match["m"][0].isupper() else name
        elif len(fields["m"]) != len(match["m"]):
            continue
        ending = "th" if own.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(own.day % 10, "th")
        if len(fields["d"]) != len(match["d"]) or (match.groupdict().get("th") or ending) != ending:
            continue
        new = value
        for name in sorted(fields, key=match.start, reverse=True):
            new = new[: match.start(name)] + fields[name] + new[match.end(name) :]
        # a date that would be read otherwise is passed over, both ways
        if (_day_in(new) or ())[:2] == (day, style):
            return new


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if it is no valid value of its kind."""
    digits = "".join(c for c in value if c in "0123456789")
    if kind == "address":
        if any(int(part) > 255 or (part[0] == "0" and part != "0") for part in value.split(".")):
            return None
        return str(IPv4Address(permute(int(IPv4Address(value)), 1 << 32, key, kind, back)))
    if kind == "day":
        return _other_day(value, key, back)
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        size = len(digits) - 1
        own = str(permute(int(digits[:-1]), 10**size, key, kind, back)).zfill(size)
        return _refill(value, own + luhn_digit(own))
    if kind == "mail":
        own = [c for c in value.lower() if c in _LETTERS]
        number = permute(int("".join(own), 36), 36 ** len(own), key, kind, back) if own else 0
        letters = []
        for _ in own:
            number, last = divmod(number, 36)
            letters.append(_LETTERS[last])
        return "".join(letters.pop() if c in _LETTERS else c for c in value.lower())
    # the country code of a phone number stays, and so does a leading zero
    country = re.match(rf"\+({_COUNTRY})", value)
    size = len(digits) - len(country[1]) if country else min(len(digits) - (digits[0] == "0" and value.isdigit()), 10)
    own = str(permute(int(digits[-size:]), 10**size, key, kind, back)).zfill(size)
    return _refill(value, digits[:-size] + own)


def _read(text: str, start: int, replaced: Callable[[str, str], str | None]) -> tuple[str, int, str] | None:
    """Kind, end and replacement of the value that starts at a place, if one does."""
    for kind, pattern in _VALUES:
        match = pattern.match(text, start)
        if match and (new := replaced(kind, match[0])) is not None:
            return kind, match.end(), new
    return None


def pseudonymizer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, dict[str, int]]]:
    """A function from a text to the text with pseudonyms and how many of each kind it has."""

    def plain(kind: str, value: str) -> str | None:
        return pseudonym(kind, value, key, back)

    @lru_cache(maxsize=100_000)
    def known(kind: str, value: str) -> str | None:
        new = plain(kind, value)
        if new is None or kind == "mail" or (_read(value, 0, plain) or ())[:2] != (kind, len(value)):
            return new
        # one that reads as something else could not be turned back
        while (_read(new, 0, plain) or ())[:2] != (kind, len(new)):
            new = plain(kind, new)
        return new

    def replace(text: str) -> tuple[str, dict[str, int]]:
        counts: dict[str, int] = {}

        def one(match: re.Match) -> str:
            new = known("mail", match[0])
            counts["mail"] = counts.get("mail", 0) + 1
            return new

        if "@" in text:
            text = _MAIL.sub(one, text)
        parts, done, at = [], 0, 0
        while start := _START.search(text, at):
            at = start.start() + 1
            if value := _read(text, start.start(), known):
                kind, at, new = value
                parts += text[done : start.start()], new
                done = at
                counts[kind] = counts.get(kind, 0) + 1
        return "".join([*parts, text[done:]]), counts

    return replace


def pseudonymized(documents: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and the number of values replaced by kind.

    Card numbers must have a valid check digit, dates must exist between 1900
    and 2099, and internet addresses must have parts up to 255; others stay.
    Dates have the year first or last, with numbers or the English, Spanish,
    French or German name of the month.  Phone numbers have a country code after
    a plus sign, groups of 3, 3 and 4 digits, or 10 or 11 digits in one run.
    Version and section numbers and round counts stay.  Every row is replaced on
    its own, so repeated rows stay alike; an empty table gives an empty one.
    A null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = pseudonymizer(key)
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                found = [(None, {}) if t is None else replace(t) for t in part.column("text").to_pylist()]
                counts = [pa.array([c.get(kind, 0) for _, c in found], pa.int32()) for kind in KINDS]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([t for t, _ in found], pa.string()), *counts],
                    names=["doc_id", "text", *(f"n_{kind}" for kind in KINDS)],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = "".join(f", n_{kind} int" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, text string{counts}")


def private_documents(spark: SparkSession, data_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """All documents with personal values replaced by pseudonyms; give a secret key of your own."""
    return pseudonymized(read_table(spark, data_dir, "documents"), key)
