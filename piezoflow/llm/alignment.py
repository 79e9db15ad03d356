"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers' tokens are laid over the bytes of each text. Places where tokens of
both end cut them into groups, and the two tokens that end there are linked. Linked
tokens end in the same bytes, so the vocabularies alone bound which pairs can occur,
however large the corpus is. All these pairs have slots of a minimal perfect hash,
which every worker builds from the vocabularies.

The first pass over the texts counts links in one dense vector for each task; the
vectors are summed as a tree. The second pass aligns the texts again and looks the
counts up.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from piezoflow.llm.perfect_hash import PerfectHash
from piezoflow.llm.pieces import PieceMemory, split_pieces
from piezoflow.llm.tokens import byte_letters, default_tokenizer
from piezoflow.llm.workers import acyclic, ship_package

BLOCK = 4096  # counts in one row of a vector
FAN_IN = 1024  # vectors added up by one task
ALIGNED_AT_ONCE = 2000  # texts

# How a byte-level vocabulary's texts are split into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def default_pieces() -> str:
    """The sentencepiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenPair:
    """Both tokenizers, the bytes of their tokens and the slots of linked pairs."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letters = byte_letters()
        with open(path_a, encoding="utf-8") as file:
            tokenizer = json.load(file)
        special = {token["content"] for token in tokenizer["added_tokens"]}
        ids = {bytes(letters[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items()
               if token not in special}
        # Ids follow the order of the merges, so they also rank them.
        self.a = Encoding("a", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, tokens))) for tokens in (self.bytes_a, self.bytes_b))
        # Pieces are encoded behind a newline, so that the model puts no space before them.
        self._lead = len(self.b.encode("\n"))
        self.links = PerfectHash(np.sort(self.linkable()))
        self.pieces = PieceMemory(self._encode, weigh=lambda ids: len(ids or b""))

    def linkable(self) -> np.ndarray:
        """All pairs of which one token's bytes end with the other's, as ``a << 32 | b``."""
        def ids_of(tokens: list[bytes]) -> dict[bytes, list[int]]:
            found: dict[bytes, list[int]] = {}
            for i, token in enumerate(tokens):
                found.setdefault(token, []).append(i)
            return found

        by_a, by_b = ids_of(self.bytes_a), ids_of(self.bytes_b)
        pairs = {i << 32 | j for i, token in enumerate(self.bytes_a) for at in range(len(token))
                 for j in by_b.get(token[at:], ())}
        pairs.update(i << 32 | j for j, token in enumerate(self.bytes_b) for at in range(len(token))
                     for i in by_a.get(token[at:], ()))
        return np.fromiter(pairs, np.uint64, len(pairs))

    def _encode(self, pieces: list[str]) -> list[bytes | None]:
        """Packed ids of the second tokenizer for each piece; None where it changes the bytes."""
        found = []
        for piece, ids in zip(pieces, self.b.encode(["\n" + piece for piece in pieces], num_threads=1)):
            ids = ids[self._lead:]
            kept = b"".join([self.bytes_b[i] for i in ids]) == piece.encode()
            found.append(array("i", ids).tobytes() if kept else None)
        return found

    def align(self, texts: list[str | None]) -> Alignment:
        texts = [" " + text if text else "" for text in texts]
        pieces = list(map(split_pieces, texts))
        ids_of = self.pieces.look_up(pieces)
        of_a, of_b = [], []
        for text, own in zip(texts, pieces):
            found = list(map(ids_of, own))
            kept = None not in found
            of_b.append(b"".join(found) if kept else b"")
            of_a.append(self.a.encode_to_numpy(text, disallowed_special=()) if kept and text else _NONE)
        return Alignment(self, of_a, of_b)


_NONE = np.zeros(0, np.uint32)


class Alignment:
    """The tokens of some texts, one after the other, and where they end together."""

    def __init__(self, pair: TokenPair, of_a: list[np.ndarray], of_b: list[bytes]):
        self.a, self.b = np.concatenate([_NONE, *of_a]).astype(np.int32), np.frombuffer(b"".join(of_b), np.int32)
        self.n_a, self.n_b = np.array(list(map(len, of_a))), np.array([len(ids) // 4 for ids in of_b])
        ends_a, ends_b = np.cumsum(pair.sizes_a[self.a]), np.cumsum(pair.sizes_b[self.b])
        ends = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), bool)
        ends[0, ends_a] = ends[1, ends_b] = True
        # Whether each token ends a group. A text's last tokens always do.
        self.closes_a, self.closes_b = ends[1, ends_a], ends[0, ends_b]
        pairs = self.a[self.closes_a].astype(np.uint64) << np.uint64(32) | self.b[self.closes_b].astype(np.uint64)
        self.slots = pair.links.slots(pairs)
        self.n_links = self.by_text(self.closes_a, self.n_a)

    @staticmethod
    def by_text(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The sum of each text's share of ``values``."""
        sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
        ends = np.cumsum(sizes)
        return sums[ends] - sums[ends - sizes]

    def groups(self) -> Iterator[str]:
        """The groups of each text, such as ``5,8|3;7|2,9``."""
        last_a, last_b = np.flatnonzero(self.closes_a), np.flatnonzero(self.closes_b)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        # Tokens of one side move back by those of the other side's earlier groups (or own group).
        group_a, group_b = (np.cumsum(closes) - closes for closes in (self.closes_a, self.closes_b))
        order[np.arange(len(self.a)) + np.r_[0, last_b + 1][group_a]] = 2 * self.a + self.closes_a
        order[np.arange(len(self.b)) + (last_a + 1)[group_b]] = 2 * self.b + self.closes_b + _SECOND
        at = 0
        for size in (self.n_a + self.n_b).tolist():
            yield "".join(map(_written().__getitem__, order[at:at + size].tolist()))[:-1]
            at += size


_SECOND = 1 << 20  # where the second vocabulary starts in the written ids; above twice any id


@lru_cache(maxsize=1)
def _written() -> _Written:
    """Each id with the sign that follows it inside a group or at its end, for both sides."""
    return _Written()


class _Written(dict):
    def __missing__(self, key: int) -> str:
        second, token = divmod(key, _SECOND)
        self[key] = f"{token // 2}{(',|', ',;')[second][token % 2]}"
        return self[key]


@lru_cache(maxsize=1)
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """Both tokenizers, loaded once per worker process."""
    return TokenPair(path_a, path_b)


def count_links(docs: DataFrame, path_a: str, path_b: str) -> np.ndarray:
    """How many links of the corpus hold each linkable pair, by its slot."""

    def count(batches):
        pair = token_pair(path_a, path_b)
        counts = np.zeros(len(pair.links), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ALIGNED_AT_ONCE):
                aligned = pair.align(batch.column(1).slice(at, ALIGNED_AT_ONCE).to_pylist())
                counts += np.bincount(aligned.slots, minlength=len(counts))
        part = TaskContext.get().partitionId()
        starts = range(0, len(counts), BLOCK)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part] * len(starts), pa.int64()), "block": pa.array(range(len(starts)), pa.int64()),
            "counts": pa.array([counts[start:start + BLOCK].tobytes() for start in starts], pa.binary())})

    def add(vectors: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in vectors.column("counts"))
        return vectors.slice(0, 1).set_column(2, "counts", pa.array([total.tobytes()], pa.binary()))

    schema = "part long, block long, counts binary"
    vectors = docs.select("doc_id", "text").mapInArrow(acyclic(count), schema)
    for _ in range(2):  # enough for a million tasks
        vectors = (vectors.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part", "block")
                   .applyInArrow(add, schema))
    counts = np.zeros(len(token_pair(path_a, path_b).links), np.int64)
    for row in vectors.collect():  # one vector, as long as the vocabularies allow
        own = np.frombuffer(row["counts"], np.int64)
        counts[row["block"] * BLOCK:row["block"] * BLOCK + len(own)] += own
    return counts


def align_tokens(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Aligns the tokens of each text by two tokenizers and rates its links by the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``path_a`` is a
    byte-level .json file of ``tokenizers``, ``path_b`` a .model file of
    ``sentencepiece``. Texts are read with a space before them, as the second adds
    one. ``n_a`` and ``n_b`` count tokens, ``n_groups`` and ``n_links`` the places
    where both end. ``count_sum`` adds up how often the corpus has each link's pair,
    and ``n_best`` counts the links whose pair is the most frequent one of its second
    token. ``groups_sha256`` is the SHA-256 of all ids, such as ``5,8|3;7|2,9``.

    Null and empty texts, and texts that the tokenizers do not keep as they are, have
    zeros and ''. Repeated rows count each time; an empty table gives no rows.
    """
    path_a, path_b = path_a or default_tokenizer(), path_b or default_pieces()
    counts = count_links(docs, path_a, path_b)
    second = (token_pair(path_a, path_b).links.keys[:, 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(most, second, counts)
    # As long as the vocabularies allow, whatever the size of the corpus.
    known = docs.sparkSession.sparkContext.broadcast((counts, counts == most[second]))

    def rate(batches):
        pair = token_pair(path_a, path_b)
        counts, best = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, ALIGNED_AT_ONCE):
                part = batch.slice(at, ALIGNED_AT_ONCE)
                aligned = pair.align(part.column(1).to_pylist())
                n_links = aligned.n_links
                sums = [aligned.by_text(values[aligned.slots], n_links) for values in (best, counts)]
                digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in aligned.groups()]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
                columns = [aligned.n_a, aligned.n_b, n_links, n_links, *sums, digests]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(acyclic(rate), _RESULT)


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of all documents between the byte-level and the sentencepiece vocabulary."""
    ship_package(spark)
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
