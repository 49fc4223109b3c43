import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from pagestream.llm import packing


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_sequences_hold_every_token_once(make_documents, words, folder):
    rows = [(i, words(i * 3 % 400)) for i in range(200)] + [(300, None), (301, ""), (302, words(30_000)), (303, "<|endoftext|> naïve 漢字")]
    found = packing.pack(make_documents(rows), os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text in rows:
        own = found[found.doc_id == doc_id].sort_values("start")
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in own.ids])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.start.to_numpy() == np.cumsum(own.length) - own.length).all()
    sizes = found.groupby("sequence_id").length.sum()
    assert (sizes.iloc[:-1] == packing.SEQUENCE_TOKENS).all()
    assert sizes.index.tolist() == list(range(len(sizes)))
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
def test_long_white_space_has_the_ids_of_the_vocabulary(folder, space):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = packing.encoder(file.read())
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    long = space * (120_000 // len(space))
    for text in (f"a{long}b", f"{long}<|endoftext|>{long}", f"x {long}", f"{long}\t9{long}\x1c."):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    # what the split pattern alone cannot take
    assert len(encode(f"a{' ' * 2_000_000}b")) > 2


def test_windows_keep_the_mixture(make_documents, words, folder):
    # ids that 5 divides have no source; they and each other source wait in queues of their own
    rows = [(i, words(200)) for i in range(1500)]
    docs = make_documents(rows)
    found = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    found["source"] = [f"s{i % 3}" if i % 5 else "" for i in found.doc_id]
    window = packing.WINDOW_TOKENS // packing.SEQUENCE_TOKENS
    found = found[found.sequence_id < found.sequence_id.max() // window * window]
    target = found.groupby("source").length.sum() / found.length.sum()
    shares = found.groupby([found.sequence_id // window, "source"]).length.sum().unstack() / packing.WINDOW_TOKENS
    assert len(shares) > 3
    assert (shares - target).abs().max().max() < 0.06


def test_empty_table(make_documents, folder):
    assert packing.pack(make_documents([]), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
