import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from piezoflow.llm.alignment import align_tokens, default_pieces
from piezoflow.llm.perfect_hash import PerfectHash
from piezoflow.llm.tokens import default_tokenizer
from piezoflow.llm.workers import ship_package

from .helpers import ODD, documents


def plain_alignment(texts):
    """All results from whole texts, with one pair of tokens compared at a time."""
    a, b = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=default_pieces())
    a.encode_special_tokens = True
    letter = letters_of_bytes()

    def bytes_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    aligned, pairs = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(letter[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes_b(i) for i in ids_b]
        raw = (" " + (text or "")).encode()
        if not text or b"".join(parts_a) != raw or b"".join(parts_b) != raw:
            aligned.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
        links = [(i, j) for i, end in enumerate(ends_a) for j in ([ends_b.index(end)] if end in ends_b else [])]
        pairs.update((ids_a[i], ids_b[j]) for i, j in links)
        aligned.append((ids_a, ids_b, links))
    most = defaultdict(int)
    for (_, second), n in pairs.items():
        most[second] = max(most[second], n)
    for one in aligned:
        if one is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        ids_a, ids_b, links = one
        counts = [pairs[ids_a[i], ids_b[j]] for i, j in links]
        starts = [(0, 0), *((i + 1, j + 1) for i, j in links)]
        groups = ";".join(",".join(map(str, ids_a[i:k + 1])) + "|" + ",".join(map(str, ids_b[j:m + 1]))
                          for (i, j), (k, m) in zip(starts, links))
        yield (len(ids_a), len(ids_b), len(links), len(links), sum(n == most[ids_b[j]] for n, (_, j) in zip(counts, links)),
               sum(counts), hashlib.sha256(groups.encode()).hexdigest())


def letters_of_bytes():
    """The letter of each byte that valid text can hold, as the library writes it."""
    write = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    characters = [chr(code) for code in (*range(0x800), *range(0x800, 0xD800, 64), *range(0x10000, 0x110000, 4096))]
    return {letter: byte for c in characters for letter, byte in zip(write(c)[0][0], c.encode())}


@pytest.mark.parametrize("parts", [1, 4])
def test_alignment_equals_a_plain_version_over_whole_texts(spark, parts):
    ship_package(spark)
    rng = random.Random(3)
    snippets = [" ", "  ", "\n", " \n", "\t", "word", "Größe", " élan", "don't", "1234", "...", "中文", "😀", "<|endoftext|>", "</s>"]
    texts = ["".join(rng.choices(snippets, k=rng.randrange(60))) for _ in range(150)] + ["a▁b", "\x00", " x"]
    rows = [*[row for row in ODD if row[0] != 6], *((100 + i, text, "a") for i, text in enumerate(texts))]
    found = align_tokens(documents(spark, rows).repartition(parts)).collect()
    expected = [(row[0], *one) for row, one in zip(rows, plain_alignment([text for _, text, _ in rows]))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_no_documents_have_no_alignment(spark):
    assert align_tokens(documents(spark, [])).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).permutation(200_000).astype(np.uint64).reshape(-1, 2)
    table = PerfectHash(keys[:80_000])
    assert sorted(table.slots(keys[:80_000])) == list(range(80_000))
    assert (table.slots(keys[80_000:]) == -1).all()
    assert len(PerfectHash(np.zeros((0, 2)))) == 0
