import os
import random

import pytest
from tokenizers import Tokenizer

from piezoflow.llm.token_counts import count_tokens
from piezoflow.llm.workers import ship_package

from .helpers import ODD, documents


def library_count(path):
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_the_whole_text(spark, name):
    ship_package(spark)
    rng = random.Random(5)
    snippets = [" ", "  ", "\n", " \n", "\t", "word", "Größe", "élan", "don't", "1234", "...", "中文", "😀", "<|endoftext|>", "▁"]
    mixed = ["".join(rng.choices(snippets, k=rng.randrange(400))) for _ in range(40)]
    # Runs without any blank leave no place to splice until the chunks have grown.
    unbroken = ["x7Qz" * 300, "word " * 90 + "ab1" * 500 + " word" * 90, " " * 900 + "a" * 900]
    rows = [*ODD, *((100 + i, text, "a") for i, text in enumerate(mixed + unbroken))]
    count = library_count(os.path.join(os.environ["TOKENIZER_DIR"], name))
    found = count_tokens(documents(spark, rows).repartition(3), os.path.join(os.environ["TOKENIZER_DIR"], name), 100, 30)
    assert (sorted(map(tuple, found.collect()))
            == sorted((i, len((text or "").encode()), count(text or "")) for i, text, _ in rows))


def test_no_documents_have_no_counts(spark):
    assert count_tokens(documents(spark, [])).count() == 0
