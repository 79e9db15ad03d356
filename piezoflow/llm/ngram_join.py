"""Exact n-gram Jaccard join with filters under several global token orders.

Two sets that are similar enough share a token among the first few of each, under
every global order of the tokens. Three orders are used in turn, each on what the
one before let through:

1. by hash, over all texts: a text whose first tokens are mostly its own has no
   partner;
2. by frequency, then hash: rare tokens first, so few texts meet at a token, and
   the tokens' positions bound how much two texts can share;
3. by frequency, then a second hash: pairs must meet here as well.

Texts with equal sets count as one. Where many texts meet at a token, each is first
compared with the most typical one; after that only texts that are still in
different components are paired, so a group of near copies costs about one
comparison per text and no link between components is lost.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from piezoflow.llm.components import connected_components
from piezoflow.llm.places import likely_rows, place, stored
from piezoflow.llm.words import shingles, word_hashes
from piezoflow.llm.workers import ship_package
from piezoflow.session import materialize

# The first filter asks for this share of a set's tokens beyond the first to be shared.
EXTRA = 0.1
BAND = 1.02  # lengths within a band differ by at most this factor


def least_overlap(n, percent: int):
    """Tokens that a set of ``n`` must share with any partner."""
    return -(-percent * n // 100)


def extra_tokens(n: int) -> int:
    return max(1, int(EXTRA * n))


def set_key(tokens: np.ndarray) -> int | None:
    """The identity of a set of tokens; none for the empty set."""
    digest = hashlib.blake2b(tokens.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) if len(tokens) else None


def text_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: its place in ``docs``, set size, key and first tokens by hash."""
    def run(batches):
        for batch in batches:
            sets = [shingles(word_hashes(text), words) for text in batch.column(2).to_pylist()]
            firsts = [x[:len(x) - least_overlap(len(x), percent) + extra_tokens(len(x))] for x in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()),
                token_lists(firsts),
            ], names=["row", "doc_id", "n", "key", "first"])

    return (docs.select(place(docs).alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "row long, doc_id long, n long, key long, first array<long>"))


def token_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def own_tokens(sets: DataFrame, tokens: str) -> DataFrame:
    """Per ``key`` with any: how many of its tokens no other key has."""
    return (sets.select("key", F.explode(tokens).alias("token")).groupBy("token")
            .agg(F.min("key").alias("key"), F.max("key").alias("last")).where(F.col("key") == F.col("last"))
            .groupBy("key").agg(F.count("*").alias("own")))


def full_sets(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """All tokens of the chosen keys, from the text of one row each."""
    def run(batches):
        for batch in batches:
            sets = [shingles(word_hashes(text), words) for text in batch.column(1).to_pylist()]
            right = pa.array([set_key(x) == key for x, key in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), token_lists(sets)],
                                             names=["key", "n", "tokens"]).filter(right)

    texts = docs.select(place(docs).alias("row"), F.col("text").cast("binary").alias("text"))
    return likely_rows(texts, chosen, "row").join(chosen, "row").select("key", "text").mapInArrow(run, "key long, n long, tokens array<long>")


def ordered_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Per set its first tokens by frequency under two tie-breaking hashes.

    Tokens that no other set has come first in both orders and are left out;
    ``skipped`` counts them.
    """
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    by_set = (tokens.join(shared, "token").groupBy("key", "n").agg(F.collect_list(F.struct("df", "token")).alias("shared"))
              .select("key", "n", F.sort_array("shared").alias("one"), F.sort_array(F.transform("shared", lambda x: F.struct(
                  x["df"].alias("df"), F.xxhash64(x["token"]).alias("tie"), x["token"].alias("token")))).alias("two")))
    skipped = F.col("n") - F.size("one")
    length = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - skipped).cast("int")
    first = lambda order: F.transform(F.slice(order, F.lit(1), length), lambda x: x["token"])
    return (by_set.where(length > 0).select("key", "n", skipped.alias("skipped"), first("one").alias("one"), first("two").alias("two")))


def can_match(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two sets that meet at a token."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n_a - F.col(f"{a}.at"), n_b - F.col(f"{b}.at"))
    return rest * (100 + percent) >= percent * (n_a + n_b)


def length_band(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(BAND)).cast("int")


def meeting_pairs(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that meet at a token and can match there.

    The first of a pair has fewer tokens, or as many and the smaller key. What follows
    the token in it limits its partner's length, and a set whose limit is below its own
    length has none. Sets are joined by length bands as well, so texts that share a long
    passage but are too different otherwise never become pairs.
    """
    longest = F.floor((F.col("n") - F.col("at")) * (100 + percent) / percent) - F.col("n")
    x = (smaller.where(longest >= F.col("n"))
         .withColumn("band", F.explode(F.sequence(length_band(F.col("n")), length_band(longest)))).alias("x"))
    y = larger.withColumn("band", length_band(F.col("n"))).alias("y")
    ordered = F.struct("x.n", "x.key") < F.struct("y.n", "y.key")
    return (x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.band") == F.col("y.band")) & ordered
                   & (F.col("x.component") != F.col("y.component")) & can_match("x", "y", percent))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")))


def similar_pairs(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` that also meet under the second order and are similar."""
    second = prefixes.select("key", "two")
    side = lambda rows, end, value: rows.select(F.col("key").alias(end), F.col(value).alias(f"{value}_{end}"))
    met = (pairs.join(side(second, "a", "two"), "a").join(side(second, "b", "two"), "b")
           .where(F.arrays_overlap("two_a", "two_b")).select("a", "b"))
    both = met.join(side(sets, "a", "tokens"), "a").join(side(sets, "b", "tokens"), "b")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(common * (100 + percent) >= percent * (F.size("tokens_a") + F.size("tokens_b"))).select("a", "b")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all similar pairs."""
    prefixes = materialize(ordered_prefixes(sets, percent), "prefixes")
    entries = materialize(prefixes.select("key", "n", "skipped", F.posexplode("one").alias("i", "token"))
                          .select("token", "key", "n", (F.col("skipped") + F.col("i")).alias("at")), "entries")
    # A typical member has few rare tokens, so it meets the others at an early position.
    typical = materialize(entries.groupBy("token").agg(F.min(F.struct("at", "key", "n")).alias("t"), F.count("*").alias("c"))
                          .where("c > 1").select("token", "t.*"), "typical")
    stars = materialize(entries.alias("x").join(typical.alias("y"), "token")
                        .where((F.col("x.key") != F.col("y.key")) & can_match("x", "y", percent))
                        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct(), "stars")
    links = materialize(similar_pairs(stars, prefixes, sets, percent), "links")

    joined = connected_components(links)
    placed = materialize(entries.join(joined.withColumnRenamed("node", "key"), "key", "left")
                         .withColumn("component", F.coalesce("component", "key")), "placed")
    # At each token, all but the largest component's sets meet every set of another component.
    sizes = placed.groupBy("token", "component").agg(F.count("*").alias("c")).groupBy("token").agg(
        F.max(F.struct("c", "component"))["component"].alias("largest"), F.count("*").alias("components"))
    mixed = materialize(sizes.where("components > 1").select("token", "largest"), "mixed")
    at_mixed = placed.join(mixed, "token")
    of_largest = F.col("component") == F.col("largest")
    across = (meeting_pairs(at_mixed.where(~of_largest), at_mixed, percent)
              .unionByName(meeting_pairs(at_mixed.where(of_largest), at_mixed.where(~of_largest), percent)).distinct())
    rest = materialize(across.join(stars, ["a", "b"], "left_anti"), "across")
    return links.unionByName(materialize(similar_pairs(rest, prefixes, sets, percent), "links"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose word shingles are similar.

    ``docs`` needs ``doc_id`` and ``text``. Two documents link when their sets of
    distinct ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links. A text with fewer words is one shingle; a null
    text or one without words has none and links with nothing, and a row with
    a null ``doc_id`` has its copies' component or null. Repeated rows are all returned; an
    empty table gives no rows. ``docs`` is read twice, and stored first if it is not
    read from files.
    """
    docs = stored(docs)
    found = materialize(text_sets(docs, words, percent), "text-sets")
    classes = materialize(found.where(F.col("key").isNotNull()).groupBy("key")
                          .agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.min("n").alias("n")), "classes")
    extra = F.greatest(F.lit(1), F.floor(F.col("n") * EXTRA))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + extra
    own = F.coalesce("own", F.lit(0))
    chosen = materialize(classes.join(own_tokens(found, "first"), "key", "left").where(first - own >= extra).select("key", "row"),
                         "chosen")
    sets = materialize(full_sets(docs, chosen, words), "sets")
    sets = materialize(sets.join(own_tokens(sets, "tokens"), "key", "left")
                       .where(F.col("n") - own >= F.ceil(F.col("n") * percent / 100)).drop("own"), "sets")
    joined = connected_components(link_sets(sets, percent)).withColumnRenamed("node", "key")
    smallest = classes.join(joined, "key").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    moved = joined.join(smallest, "component").select("key", "component_id")
    ids = materialize(classes.join(moved, "key", "left").select("key", F.coalesce("component_id", "doc_id").alias("component_id")), "ids")
    return (found.select("doc_id", F.col("n").alias("n_shingles"), "key").join(ids, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, columns unchanged.

    The one of the smallest ``doc_id`` stays, once. Rows with a null ``doc_id`` stay.
    """
    found = near_duplicates(docs)
    kept = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (docs.where(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where(F.col("doc_id").isNull())))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: nine tenths of their three-word shingles in common."""
    ship_package(spark)
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=90)
