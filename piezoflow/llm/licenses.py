"""License notices in documents, by phrases and by set similarity.

Phrases are found where their words stand in a row. Reworded notices are found by
an exact similarity join between text blocks and notice templates: a block
matches if it holds at least THRESHOLD of a template's distinct words and those that
tell its license from others with nearly the same notice. Template words are ordered by how many documents hold them, rarest first; a block can only
match if it holds one of the first few (prefix filter), enough words (length
filter) and enough of those that come later in the order (positional filter).
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from piezoflow.llm.workers import ship_package

# Phrase and label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notice, in normalised words, and label.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license": "apache-2",
    "this work is licensed under the gnu general public license version": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution noncommercial international license": "cc-by-nc",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "the contents of this file are subject to the mozilla public license version you may not use this file except in "
    "compliance with the license": "mpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "permission is hereby granted free of charge to any person obtaining a copy of the font software": "ofl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
}
# Per label, words that tell its notices from those of other licenses; a block needs all of one group.
MARKS = {
    "gpl": (("gnu", "general"), ("gnu", "public")),
    "cc-by-nc": (("noncommercial",), ("non", "commercial")),
    "lgpl": (("gnu", "lesser"),),
    "agpl": (("gnu", "affero"),),
    "mpl": (("mozilla",),),
    "boost": (("organization",),),
    "ofl": (("font",),),
}
# Per label, words that show another license's notice when they stand in or next to the block.
RIVALS = {
    "gpl": ("lesser", "affero"),
    "apache-2": ("mozilla",),
    "mit": ("organization", "font"),
}
THRESHOLD = 0.8
# A block is a run of this many times the template's words.
BLOCK = 1.25

# Words are digits, letters a-z after lower-casing and all non-ASCII characters.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_NORMAL).split()


def phrase_starts(joined: bytes, phrase: str) -> list[int]:
    """Word positions at which a phrase starts; ``joined`` has single blanks around words."""
    target, starts, at = f" {phrase} ".encode(), [], 0
    while (at := joined.find(target, at)) >= 0:
        starts.append(joined.count(b" ", 0, at))
        at += 1
    return starts


class TemplateIndex:
    """Templates with their words in global order of frequency."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float,
                 marks: dict[str, tuple[tuple[str, ...], ...]] = MARKS):
        self.templates = []
        self.by_prefix: dict[bytes, set[int]] = {}
        for text, label in templates.items():
            words = text.encode().split()
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            for word in ordered[:len(ordered) - needed + 1]:
                self.by_prefix.setdefault(word, set()).add(len(self.templates))
            groups = [{word.encode() for word in group} for group in marks.get(label, ())]
            rivals = {word.encode() for word in RIVALS.get(label, ())}
            self.templates.append((label, ordered, needed, round(BLOCK * len(words)), groups, rivals))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Per label, the largest share of a template's words within one block."""
        if self.by_prefix.keys().isdisjoint(words):
            return {}
        present, found = set(words), {}
        for i in {i for word in self.by_prefix.keys() & present for i in self.by_prefix[word]}:
            label, ordered, needed, block, groups, rivals = self.templates[i]
            if self._can_match(ordered, needed, present):
                best = self._densest(words, set(ordered), block, groups, rivals)
                if best >= needed:
                    found[label] = max(found.get(label, 0.0), best / len(ordered))
        return found

    @staticmethod
    def _can_match(ordered: list[bytes], needed: int, present: set[bytes]) -> bool:
        """Length and positional filters: the words so far and all later ones must suffice."""
        matched = 0
        for at, word in enumerate(ordered):
            matched += word in present
            if len(present) < needed or matched + len(ordered) - at - 1 < needed:
                return False
        return True

    @staticmethod
    def _densest(words: list[bytes], wanted: set[bytes], block: int, groups: list[set[bytes]], rivals: set[bytes]) -> int:
        """Most distinct template words within ``block`` words of text that hold one of
        ``groups``, if any, and have none of ``rivals`` in or next to them."""
        others = set().union(*groups) - wanted
        hits = [(at, word) for at, word in enumerate(words) if word in wanted or word in others]
        inside: Counter[bytes] = Counter()
        best = first = 0
        for at, word in hits:
            inside[word] += 1
            while hits[first][0] <= at - block:
                inside[hits[first][1]] -= 1
                if not inside[hits[first][1]]:
                    del inside[hits[first][1]]
                first += 1
            if not groups or any(group <= inside.keys() for group in groups):
                held = len(inside) - len(others & inside.keys())
                if held > best and rivals.isdisjoint(words[max(0, at - 2 * block):at + block]):
                    best = held
        return best


def template_frequency(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """Documents that hold each template word, counted over all documents."""
    vocabulary = frozenset(word for text in templates for word in text.encode().split())

    def count(batches):
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Phrase places and license labels of every whole text.

    ``docs`` needs ``doc_id`` and ``text``. ``n_base`` counts the places where a
    phrase stands, ``first_word`` and ``last_word`` are the smallest and largest word
    position of one (else null). ``labels`` adds the labels of matching templates to
    ``base_labels``. ``score`` is 1 with a phrase, else the best template's share of
    words found, 0 without a match. Null and empty texts have no words and no
    labels; repeated rows are all kept; an empty table gives no rows.
    """
    index = TemplateIndex(templates, template_frequency(docs, templates), threshold)

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                joined = b" " + b" ".join(words) + b" "
                places = [(label, at) for phrase, label in phrases.items() for at in phrase_starts(joined, phrase)]
                base, starts = {label for label, _ in places}, [at for _, at in places]
                similar = index.matches(words)
                rows.append((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base.union(similar))),
                             1.0 if places else max(similar.values(), default=0.0)))
            if rows:
                types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[x.split()[0] for x in _SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, _SCHEMA)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    ship_package(spark)
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
