import random
import re
from hashlib import sha256

from pagestream.llm import periodic_runs


def brute_runs(words):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    # the smallest period of a stretch is found first
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def brute_text(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts():
    source = random.Random(5)
    yield from (None, "", " \t\n", "one", "ab " * 23, "ab " * 24, "a b " * 12 + "a", "é x " * 30, "x y  " * 40)
    for _ in range(150):
        words = [source.choice("abc") for _ in range(source.randint(0, 40))]
        for _ in range(source.randint(0, 3)):
            unit = [source.choice("abcdef") for _ in range(source.choice((1, 2, 3, 7, 8, 9, 30)))]
            words += unit * source.randint(2, 6) + unit[: source.randint(0, len(unit))]
            words += [source.choice("ab") for _ in range(source.randint(0, 9))]
        yield source.choice((" ", "\n", " \r\n ")).join(words)


def test_runs_equal_brute_force(make_documents):
    rows = list(enumerate(looping_texts()))
    found = {r.doc_id: r for r in periodic_runs.without_loops(make_documents(rows)).collect()}
    assert len(found) == len(rows)
    some = 0
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].text == brute_text(words, runs)
        some += len(runs)
    assert some > 100


def test_report_names_the_strongest_run(make_documents):
    # 24 words at period 8, then 40 at period 4, then 40 at period 4 again
    text = " ".join("abcdefgh" * 3) + " - " + " ".join("ijkl" * 10) + " - " + " ".join("mnop" * 10)
    rows = [(1, text), (2, text), (2, text), (3, None)]
    found = periodic_runs.document_loops(make_documents(rows)).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [1, 2, 2, 3]
    lines = "0,24,8\n25,40,4\n66,40,4\n"
    left = "a b c d e f g h - i j k l - m n o p"
    expected = (3, 25, 40, 4, 10_000, sha256(lines.encode()).hexdigest(), sha256(left.encode()).hexdigest())
    assert tuple(found[0])[1:] == tuple(found[2])[1:] == expected
    assert tuple(found[3])[1:] == (0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())


def test_long_text_and_empty_table(make_documents, words):
    unit = words(50_000)
    found = periodic_runs.without_loops(make_documents([(1, f"{unit} {unit} {unit} {unit}"), (2, "a " * 300_000)])).collect()
    assert [tuple(r) for r in found[0].runs] == [(0, 200_000, 50_000)]
    assert found[0].text == unit
    assert [tuple(r) for r in found[1].runs] == [(0, 300_000, 1)] and found[1].text == "a"
    assert periodic_runs.document_loops(make_documents([])).count() == 0
