import random
from collections import Counter

import pytest

from pagestream.llm import repeats


def brute_removal(rows):
    """Length, removed bytes, runs and what is left, from all 200-byte strings."""
    texts = {i: (t or "").encode() for i, t in rows}
    counts = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if counts[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out[i] = len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)
    return out


@pytest.mark.parametrize("held_rows, crowded_rows", [(50_000, 4096), (3, 4096), (50_000, 2)])
def test_removal_equals_brute_force(make_documents, monkeypatch, held_rows, crowded_rows):
    monkeypatch.setattr(repeats, "_HELD_ROWS", held_rows)
    monkeypatch.setattr(repeats, "CROWDED_ROWS", crowded_rows)
    source = random.Random(1)

    def text(count):
        return "".join(source.choice("abcdefgh é") for _ in range(count))

    passage, other = text(400), text(201)
    rows = [(i, text(source.randint(0, 300)) + passage[source.randint(0, 90) : source.randint(250, 400)] + text(50)) for i in range(40)]
    rows += [(50, "a" * 500), (51, None), (52, ""), (53, other + other), (54, "ab" * 150 + "x"), (55, text(150)), (56, text(40_000) + other)]
    rows += [(60 + i, passage) for i in range(20)]
    found = repeats.without_repeats(make_documents(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_removal(rows)


def test_rows_with_one_id_are_separate_documents(make_documents, words):
    passage = words(80)
    texts = [words(90) + passage, passage + words(10), "short", "short", None, words(200), passage[:250], words(60) * 2]
    found = repeats.without_repeats(make_documents([(7, t) for t in texts])).collect()
    assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(brute_removal(list(enumerate(texts))).values())


def test_a_short_footer_on_many_pages(make_documents, words, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_ROWS", 50)
    footer = " | Terms of use | Privacy | Contact us | About this site | All pages | Printable version | Help and imprint of the site"
    rows = [(i, words(40) + footer + words(30)) for i in range(300)]
    rows += [(300 + i, rows[i][1][60:] if i % 2 else words(10) + rows[i][1]) for i in range(20)]
    found = repeats.without_repeats(make_documents(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_removal(rows)


def test_empty_table(make_documents):
    assert repeats.without_repeats(make_documents([])).count() == 0
