import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from piezoflow.llm import packing, token_files
from piezoflow.llm.pieces import ENTRY_BYTES, PieceMemory, split_pieces
from piezoflow.llm.tokens import NUMBER_BYTES, TextEncoder, default_tokenizer, encode_pieces, text_encoder
from piezoflow.llm.workers import ship_package

from .helpers import ODD, documents


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def ids_of(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


# Blanks of every kind, letters, digits, marks and a special token, in any order.
SNIPPETS = [" ", "\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u180e", "\u200b", "a", "word", "É",
            "'s", "'", "7", "!", "...", "\u0301", "中文", "😀", "<|endoftext|>", "<|", "\u2581"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=14).map("".join))
def test_pieces_have_the_ids_of_the_whole_text(text):
    assert "".join(split_pieces(text)) == text
    assert np.frombuffer(text_encoder(default_tokenizer()).encode([text])[0], "<u4").tolist() == ids_of(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([" ", " ", "\n", "  ", ""]), st.text("abÉßжΩ²ª7'_.,!<|>中\0\u0345", max_size=5))))
def test_words_with_marks_have_the_ids_of_the_whole_text(parts):
    text = "".join(blank + word for blank, word in parts)
    assert "".join(split_pieces(text)) == text
    assert np.frombuffer(text_encoder(default_tokenizer()).encode([text])[0], "<u4").tolist() == ids_of(text)


class Watched:
    """A tokenizer that notes the texts which it has to split into words."""

    def __init__(self):
        self.texts = []

    def __getattr__(self, name):
        return getattr(tokenizer(), name)

    def encode_batch_fast(self, texts, **options):
        self.texts += texts
        return tokenizer().encode_batch_fast(texts, **options)


def test_words_are_not_split_again_for_each_punctuation():
    watched, pieces = Watched(), [f" {word}{mark}" for word in ("größer", "tree", "été") for mark in ("", ",", ".", "!!")]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode_pieces(watched, pieces)] == list(map(ids_of, pieces))
    assert not any(word in text for text in watched.texts for word in ("größer", "tree", "été"))


def test_an_encoder_with_little_room_forgets_and_stays_right():
    encoder = TextEncoder(default_tokenizer(), room=10 * NUMBER_BYTES)
    for start in range(0, 300, 100):
        texts = [" ".join(f"w{i}" for i in range(start, start + 100)), None, "w1 w5", ""]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == list(map(ids_of, texts))
    assert encoder.encode([]) == []
    assert 0 < len(encoder) <= 11


def test_remembered_pieces_stay_within_their_room():
    memory = PieceMemory(lambda pieces: [piece.encode() for piece in pieces], room=10 * (ENTRY_BYTES + 10))
    for start in range(0, 1000, 100):
        texts = [[f"w{i}" for i in range(start, start + 100)], ["w1", "w5"]]
        found = memory.look_up(texts)
        assert [found(piece) for piece in texts[0] + texts[1]] == [p.encode() for p in texts[0] + texts[1]]
    memory.look_up([])
    assert 0 < len(memory) <= 11


def test_token_files_hold_every_text_in_order(spark, tmp_path):
    ship_package(spark)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, ODD).repartition(3), path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted(i for i, _, _ in ODD)
    texts = dict((i, text) for i, text, _ in ODD)
    start = 0
    for r in rows:
        assert list(r["ids"]) == [*ids_of(texts[r["doc_id"]]), 0]
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]))
        start += len(r["ids"])


def test_token_files_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, []), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_checksum_is_that_of_unsigned_32_bit_ids(spark):
    row = spark.sql("select array(1, 50256, 0) ids").select(token_files.ids_crc32("ids")).first()
    assert row[0] == zlib.crc32(np.array([1, 50256, 0], "<u4").tobytes())


@pytest.mark.parametrize("lengths", [[], [1], [2048], [5000, 3, 2047, 2048, 1], [1200] * 50, list(range(1, 400))])
def test_packing_places_every_id_once_with_little_padding(lengths):
    windows = packing.pack(lengths)
    places = sorted(piece for window in windows for piece in window)
    for doc, n in enumerate(lengths):
        end = 0
        for _, start, size in [p for p in places if p[0] == doc]:
            assert start == end and size > 0
            end = start + size
        assert end == n
    filled = [sum(size for _, _, size in window) for window in windows]
    assert all(n <= 2048 for n in filled)
    assert sum(2048 - n for n in filled if n & (n - 1)) <= 0.01 * sum(lengths)


def test_the_tightest_open_window_is_taken():
    opened = packing.OpenWindows(16)
    for room, window in ((9, 0), (5, 1), (7, 2), (5, 3)):
        opened.add(room, window)
    assert opened.take_tightest(6) == (7, 2)
    assert opened.take_tightest(6) == (9, 0)
    assert opened.take_tightest(6) is None
    assert {opened.take_tightest(1), opened.take_tightest(5)} == {(5, 1), (5, 3)}


def test_packed_pieces_rebuild_the_documents(spark):
    ship_package(spark)
    docs = documents(spark, [row for row in ODD if row[0] != 5] + [(5, "same words", "b")]).repartition(2)
    rows = packing.pack_documents(docs).collect()
    for doc_id, text in {i: ("same words" if i == 5 else text) for i, text, _ in ODD}.items():
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*ids_of(text), 1]
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 2048
    assert packing.pack_documents(documents(spark, [])).count() == 0
    twice = packing.pack_documents(documents(spark, ODD)).where("doc_id = 5").agg(F.sum("length")).first()[0]
    assert twice == 2 * (len(ids_of("same words in this text here")) + 1)
