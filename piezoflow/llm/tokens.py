"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The ids are those that the library gives for the whole text, special tokens that
the text spells out included. Every distinct piece is encoded once, which takes a
fraction of the time; see ``pieces``.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice
from sys import getsizeof

import numpy as np

from piezoflow.llm.pieces import split_pieces

ROOM = 64 << 20  # bytes of remembered pieces
NUMBER_BYTES = 100  # of a piece's number, its place in the dictionary and where its ids end
_WORD = re.compile(r" ?[^\s\u180e]+").fullmatch
# Latin, Greek and Cyrillic letters, which all versions of Unicode agree on.
_ALPHABETS = (r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u02c1\u0386\u0388-\u038a\u038c\u038e-\u03a1\u03a3-\u03f5"
              r"\u03f7-\u0481\u048a-\u052f")
# The marks start no special token.
_WORD_AND_MARKS = re.compile(rf"( [{_ALPHABETS}]+)([!-&(-/:;=?@\[-`{{}}~]*)").fullmatch


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """One tokenizer per worker process and file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _encode_any(tokenizer, pieces: list[str]) -> dict[str, bytes]:
    """Packed ids of each piece.

    Plain words are encoded in one call, which saves a good part of the time; a
    newline keeps them apart and marks the cuts.
    """
    newline = tokenizer.encode("\n", add_special_tokens=False).ids
    words = list(filter(_WORD, pieces)) if len(newline) == 1 else []
    found = {}
    if words:
        ids = tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids
        packed = np.array(ids, "<u4")
        ends = [*(4 * np.flatnonzero(packed == newline[0])).tolist(), 4 * len(packed)]
        raw, start = packed.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            found[word] = raw[start:end]
            start = end + 4
    others = [piece for piece in pieces if piece not in found]
    for piece, own in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
        found[piece] = np.array(own.ids, "<u4").tobytes()
    return found


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


_LETTERS = "".join(sorted(byte_letters(), key=byte_letters().get))


@lru_cache(maxsize=2)
def _splits_words(tokenizer) -> bool:
    """Whether letters behind a space, and punctuation behind these, reach the model as they are."""
    parts = json.loads(tokenizer.to_str())
    splitter = parts["pre_tokenizer"] or {}
    return (parts["model"]["type"] == "BPE" and not parts["model"]["dropout"] and parts["normalizer"] is None
            and splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
            and all(set(token["content"]) & set("<|>") for token in parts["added_tokens"]))


def encode_pieces(tokenizer, pieces: list[str]) -> list[bytes]:
    """Packed ids of each piece.

    Most pieces are a word with or without punctuation. The tokenizer's model gets
    these words directly, which saves the time for splitting them again.
    """
    if not _splits_words(tokenizer):
        return list(map(_encode_any(tokenizer, pieces).__getitem__, pieces))
    parts = [found and found.groups() for found in map(_WORD_AND_MARKS, pieces)]
    others = {part[1] if part else piece for piece, part in zip(pieces, parts)}
    found = _encode_any(tokenizer, list(others))
    words = "\n".join([part[0] for part in parts if part])
    letters = iter(codecs.charmap_decode(words.encode(), "strict", _LETTERS)[0].split(_LETTERS[10]))
    tokenize = tokenizer.model.tokenize
    return [array("I", [token.id for token in tokenize(next(letters))]).tobytes() + found[part[1]] if part
            else found[piece] for piece, part in zip(pieces, parts)]


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class TextEncoder:
    """Encodes texts to ids packed as little-endian unsigned 32-bit integers.

    The pieces met first are remembered, within ``room`` bytes. Their ids lie one
    after the other in an array, from which those of a text are gathered.
    """

    def __init__(self, path: str, room: int = ROOM):
        self._tokenizer = load_tokenizer(path)
        self._room = room
        self._numbers = _Numbers()
        self._ids, self._ends = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self._numbers)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; empty bytes for a null or empty one."""
        known = len(self._numbers)
        # One text is split at a time, so that only new pieces take up memory.
        numbers = [np.fromiter(map(self._numbers.__getitem__, split_pieces(text or "")), np.int32) for text in texts]
        ids, ends = self._learn(list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1])
        pieces = np.concatenate([np.zeros(0, np.int32), *numbers])
        starts = ends[pieces]
        sizes = ends[pieces + 1] - starts
        places = np.r_[0, np.cumsum(sizes)]
        raw = ids[np.arange(places[-1]) + np.repeat(starts - places[:-1], sizes)].tobytes()
        cuts = (4 * places[np.cumsum([0, *map(len, numbers)])]).tolist()
        return [raw[start:end] for start, end in zip(cuts, cuts[1:])]

    def _learn(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and where each piece's end, with those of new pieces, of which as many are kept as fit."""
        found = encode_pieces(self._tokenizer, new)
        ids = np.concatenate([self._ids, np.frombuffer(b"".join(found), "<u4")])
        ends = np.r_[self._ends, self._ends[-1] + np.cumsum([len(own) // 4 for own in found], dtype=np.int64)]
        fit = 0
        while fit < len(new) and self._room > 0:
            self._room -= NUMBER_BYTES + getsizeof(new[fit]) + len(found[fit])
            fit += 1
        for _ in new[fit:]:
            self._numbers.popitem()
        if fit:
            self._ends = ends[:len(self._numbers) + 1].copy()
            self._ids = ids[:self._ends[-1]].copy()
        return ids, ends


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process; what it remembers stays within its bound."""
    return TextEncoder(path)
