import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_fixtures import documents, made_up, no_documents, texts

from tremorlake.llm.packing import fit_together, pack_documents
from tremorlake.llm.prefix_counts import PrefixCounts, token_counts
from tremorlake.llm.word_tokens import load_tokenizer, tokenizer_path

# Made up to hold what tokenizers treat specially.
ODD = ["", None, "don't STOP <|endoftext|>x", "İstanbul ΣΑΣ 12½ ²", "áb  c d \u0085", "x" * 5000, "漢字 🙂🙂 \x1f|", "\n\t"]


@pytest.fixture(scope="module")
def library():
    return load_tokenizer(tokenizer_path())


def test_counts_are_those_of_the_library(documents, texts, library):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(documents).collect()}
    tokens = {d: len(library.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}
    assert got == {d: (len(t.encode()), tokens[d], tokens[d] > 2048) for d, t in texts.items()}


def test_odd_texts_and_the_longest_prefix_within_a_limit(made_up, no_documents, library):
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in token_counts(made_up(*ODD), limit=4).collect():
        text = ODD[r.doc_id] or ""
        assert r.n_tokens == count(text)
        if len(text) < 100:
            assert count(text[: r.fits_chars]) <= 4 and (not r.over_limit or count(text[: r.fits_chars + 1]) > 4)
    assert token_counts(no_documents).count() == 0


def test_every_prefix_has_its_own_count(library):
    text = "Don't re-encode, 2nd  thing"
    expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
    assert PrefixCounts(tokenizer_path()).prefixes(text) == expected


def test_long_words_take_one_pass_and_little_memory(library):
    draw = np.random.default_rng(8)
    counter = PrefixCounts(tokenizer_path())
    word = "we're" + "".join(draw.choice(list("acgté"), 400)) + "12!?'ll"
    assert list(counter.beginnings(word)) == [len(library.encode(word[:k], add_special_tokens=False).ids) for k in range(1, len(word) + 1)]
    word = "".join(draw.choice(list("acgt"), 200_000))
    tracemalloc.start()
    assert counter.word(word) == len(library.encode(word, add_special_tokens=False).ids)
    assert tracemalloc.get_traced_memory()[1] < 20e6
    tracemalloc.stop()


def test_every_token_lies_in_one_piece(documents, texts, library):
    pieces = pack_documents(documents.repartition(40)).toPandas()
    ids = {d: np.array(library.encode(t, add_special_tokens=False).ids + [1], "<u4") for d, t in texts.items()}
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own["length"].cumsum() - own["length"] == own["start"]).all() and own["length"].sum() == len(ids[doc_id])
        assert [zlib.crc32(ids[doc_id][s : s + n]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
    assert set(pieces["doc_id"]) == set(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["length"].cumsum() - own["length"] == own["offset"]).all() and own["length"].sum() <= 2048
    assert pieces["length"].sum() > 0.97 * 2048 * pieces["sequence_id"].nunique()


def test_packing_small_and_repeated_rows(made_up, no_documents):
    docs = made_up(None, "a b c")
    pieces = pack_documents(docs.unionByName(docs)).where(F.col("start") == 0)
    assert sorted(r.doc_tokens for r in pieces.collect()) == [1, 1, 4, 4]
    assert pack_documents(no_documents).count() == 0


def test_pieces_fill_the_fullest_sequence_with_room():
    assert fit_together([4, 6, 3, 7], 10) == [(1, 6), (1, 0), (0, 7), (0, 0)]
