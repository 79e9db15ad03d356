"""Exact token counts of whole texts, very long ones spread over tasks.

Texts of ordinary length are counted where they are read. A very long one is cut into
overlapping chunks that are encoded apart, with offsets. Neighbouring chunks are
spliced at a space after a non-blank character inside their overlap at which both
have a token border: tokens on either side do not depend on what lies beyond it.
Where an overlap has no such place, the text is cut again with wider chunks and
overlaps, until there is one or the whole text is a single chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from piezoflow.llm.pieces import PieceMemory, split_pieces
from piezoflow.llm.tokens import default_tokenizer, encode_pieces, load_tokenizer
from piezoflow.llm.workers import acyclic, ship_package
from piezoflow.session import materialize

CHUNK = 1 << 15  # characters; longer texts are cut
OVERLAP = 1 << 8
WIDER = 16
LIMIT = 1024
COUNTED_AT_ONCE = 2000  # texts
_BORDER = re.compile(r"(?<=\S) ")

_COUNTED = "row long, doc_id long, n_bytes long, n_tokens long, text string"
_SPLICED = "row long, at int, n_tokens long, left_at array<long>, left_n array<long>, right_at array<long>, right_n array<long>"


class JsonCounter:
    """Counts with the ``tokenizers`` library, special tokens spelled out in a text included."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._pieces = PieceMemory(self._count_pieces, weigh=lambda n: 0)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        return [len(ids) // 4 for ids in encode_pieces(self._tokenizer, pieces)]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [split_pieces(text) for text in texts]
        n_of = self._pieces.look_up(pieces)
        return [sum(map(n_of, own)) for own in pieces]

    def offsets(self, text: str) -> np.ndarray:
        """First and last character border of each token."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).offsets, np.int64).reshape(-1, 2)


@lru_cache(maxsize=1)
def _load_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class ModelCounter:
    """Counts with the ``sentencepiece`` library."""

    def __init__(self, path: str):
        self._model = _load_pieces(path)

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def offsets(self, text: str) -> np.ndarray:
        found = self._model.encode(text, return_type="proto").pieces
        in_bytes = np.array([(piece.begin, piece.end) for piece in found], np.int64).reshape(-1, 2)
        raw = np.frombuffer(text.encode(), np.uint8)
        characters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]  # begun before each byte
        return characters[in_bytes]


@lru_cache(maxsize=1)
def text_counter(path: str) -> JsonCounter | ModelCounter:
    return (ModelCounter if path.endswith(".model") else JsonCounter)(path)


def chunks(text: str, size: int, overlap: int) -> Iterator[tuple[int, str]]:
    """Start and text of chunks that reach ``overlap`` characters into the next one."""
    for start in range(0, max(len(text), 1), size):
        yield start, text[start:start + size + overlap]


def borders(text: str, offsets: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``low`` to ``high`` where chunks may be spliced, and the tokens before each."""
    places = np.array([found.start() for found in _BORDER.finditer(text, low, high)], np.int64)
    before = np.searchsorted(offsets[:, 1], places, "right")
    following = np.r_[offsets[:, 0], len(text)][before]
    whole = following >= places  # no token reaches across
    return places[whole], before[whole]


def count_tokens(docs: DataFrame, tokenizer: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer``
    is a .json file of the ``tokenizers`` library or a .model file of
    ``sentencepiece``; counts are those of the library for the whole text, without
    begin and end tokens. A null or empty text has 0; repeated rows are counted
    each time; an empty table gives no rows.
    """
    tokenizer = tokenizer or default_tokenizer()

    def first_pass(batches):
        counter, row = text_counter(tokenizer), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, COUNTED_AT_ONCE):
                part = batch.slice(at, COUNTED_AT_ONCE)
                texts = part.column(2).to_pylist()
                short = [len(text) <= chunk for text in texts]
                counts = iter(counter.count([text for text, ok in zip(texts, short) if ok]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(texts))), part.column(0), part.column(1),
                    pa.array([next(counts) if ok else None for ok in short], pa.int64()),
                    pa.array([None if ok else text for text, ok in zip(texts, short)], pa.string()),
                ], names=["row", "doc_id", "n_bytes", "n_tokens", "text"])
                row += len(texts)

    text = F.coalesce("text", F.lit(""))
    counted = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                    text.alias("text")).mapInArrow(acyclic(first_pass), _COUNTED), "token-counts")
    done = counted.where("n_tokens is not null").drop("row", "text")
    rest = counted.where("n_tokens is null").drop("n_tokens")
    while not rest.isEmpty():
        found = materialize(rest.join(_spliced(rest, tokenizer, chunk, overlap), "row"), "long-texts")
        done = done.unionByName(found.where("n_tokens is not null").select(*done.columns))
        rest = found.where("n_tokens is null").drop("n_tokens")
        chunk, overlap = chunk * WIDER, overlap * WIDER
    return done


def _spliced(texts: DataFrame, tokenizer: str, size: int, overlap: int) -> DataFrame:
    """``n_tokens`` for each ``row``, null where two chunks have no common border."""

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for at, (_, part) in enumerate(chunks(text.as_py(), size, overlap)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "at": pa.array([at], pa.int32()), "text": [part]})

    def encode(batches):
        counter = text_counter(tokenizer)
        for batch in batches:
            rows = []
            for row, at, text in zip(*(column.to_pylist() for column in batch.columns)):
                offsets = counter.offsets(text)
                left, right = borders(text, offsets, 1, overlap), borders(text, offsets, size, len(text))
                rows.append((row, at, len(offsets), left[0] + at * size, left[1], right[0] + at * size, right[1]))
            columns = zip(*rows) if rows else [[]] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 4]
            names = ["row", "at", "n_tokens", "left_at", "left_n", "right_at", "right_n"]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    parts = (texts.select("row", "text").mapInArrow(cut, "row long, at int, text string")
             .repartition("row", "at").mapInArrow(acyclic(encode), _SPLICED))
    order = Window.partitionBy("row").orderBy("at")
    splice = F.try_element_at(F.array_intersect("right_at", F.lead("left_at").over(order)), F.lit(1))
    joined = parts.withColumn("to", splice).withColumn("from", F.lag("to").over(order)).withColumn(
        "last", F.lead("at").over(order).isNull())
    n_before = lambda at, n, place: F.try_element_at(n, F.array_position(at, place).cast("int"))
    end = F.when(F.col("last"), F.col("n_tokens")).when(F.col("to").isNotNull(), n_before("right_at", "right_n", F.col("to")))
    start = F.when(F.col("at") == 0, 0).when(F.col("from").isNotNull(), n_before("left_at", "left_n", F.col("from")))
    # Every chunk counts its tokens between two splices; one missing splice leaves the text open.
    return (joined.withColumn("own", end - start).groupBy("row")
            .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed a context of 1,024 tokens."""
    ship_package(spark)
    return (count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .withColumn("over_limit", F.col("n_tokens") > LIMIT))
