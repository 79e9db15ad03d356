"""The trie of conversation beginnings, and what sharing them saves.

Conversations that start with the same turns share the nodes of these turns. A node
is known by a 128-bit digest of its turns. Tasks take blocks of conversations: each
enumerates the distinct beginnings in its block, gives them slots of a minimal
perfect hash, counts in flat arrays and adds up subtrees level by level along the
parents' slots. What a block found is then summed by digest.

A subtree's sum over blocks is exact because every node brings its own value into
one block only, that of its smallest conversation, whose path to the root lies there.
Long conversations are cut into bands of turns; what lies below a band is handed up to it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from piezoflow.llm.perfect_hash import PerfectHash
from piezoflow.session import materialize

BAND = 256  # turns of a conversation that stay together in one row
_WORD = r"[^\x20\x09-\x0D]+"
_PATHS = "array<struct<depth:int,a:bigint,b:bigint,words:int>>"


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 0, ``turn_key`` and ``words`` of every turn.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are
    ordered by ``turn``, null first; turns that share one, by the digest of role and
    text. Repeated rows are turns of their own; rows without ``conv_id`` are left
    out; a null role or text is empty. The sort runs over all turns at once, so a
    conversation with many of them is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn_key"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"))
    order = [F.col("conv_id"), F.asc_nulls_first("turn"), F.col("turn_key")]
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.spark_partition_id().alias("part"), "turn_key", "words")

    def place(batches):
        last, count = None, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            at = np.arange(len(ids)) - np.repeat(starts, np.diff(np.r_[starts, len(ids)]))
            if ids[0] == last:
                at[:starts[1] if len(starts) > 1 else None] += count
            last, count = ids[-1], int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)],
                                             names=["conv_id", "part", "turn_key", "words", "at"])

    placed = materialize(ranged.mapInArrow(place, "conv_id long, part int, turn_key binary, words int, at long"), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only conversations cut by the border between two partitions: no more rows than partitions.
    before = (placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
              .select("conv_id", "part", F.sum("n").over(earlier).alias("before")).where(F.col("before") > 0))
    return placed.join(F.broadcast(before), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("at") + F.coalesce("before", F.lit(0))).alias("place"), "turn_key", "words")


class _Block:
    """The beginnings in one block of conversation bands, by slot of a perfect hash."""

    def __init__(self, batch: pa.RecordBatch):
        turns = batch.column("turns")
        self.conv_id = batch.column("conv_id").to_numpy()
        self.sizes = turns.value_lengths().to_numpy()
        self.ends = np.cumsum(self.sizes)
        flat = turns.flatten()
        depth, words = (flat.field(name).to_numpy() for name in ("depth", "words"))
        first = self.ends - self.sizes
        keys = np.empty((len(depth), 2), np.uint64)
        parents = np.zeros_like(keys)
        for part, name in enumerate(("a", "b")):
            entry = batch.column(f"entry_{name}").to_numpy()
            running = np.bitwise_xor.accumulate(np.r_[0, flat.field(name).to_numpy()])
            keys[:, part] = (running[1:] ^ np.repeat(running[first] ^ entry, self.sizes)).view(np.uint64)
            parents[1:, part] = keys[:-1, part]
            parents[first, part] = entry.view(np.uint64)
        self.table = PerfectHash(np.unique(keys.view([("a", "u8"), ("b", "u8")]).ravel()).view(np.uint64).reshape(-1, 2))
        self.slots = self.table.slots(keys)
        own = np.zeros(len(self.table), np.int64)
        own[self.slots] = np.arange(len(depth))
        if (parents != parents[own[self.slots]]).any() or (depth != depth[own[self.slots]]).any():
            raise ValueError("two different beginnings share a digest")
        self.depth, self.words, self.parents = depth[own], words[own], parents[own]

    def result(self, **columns: np.ndarray) -> pa.RecordBatch:
        keys = self.table.keys.view(np.int64)
        return pa.RecordBatch.from_pydict({"a": keys[:, 0], "b": keys[:, 1], **columns})


def _count(batches):
    """How many conversations of the block start with each beginning, and the smallest of them."""
    for batch in batches:
        if batch.num_rows:
            block = _Block(batch)
            smallest = np.full(len(block.table), np.iinfo(np.int64).max)
            np.minimum.at(smallest, block.slots, np.repeat(block.conv_id, block.sizes))
            parents = block.parents.view(np.int64)
            yield block.result(depth=block.depth, parent_a=parents[:, 0], parent_b=parents[:, 1], words=block.words,
                               n_convs=np.bincount(block.slots), conv_id=smallest)


def _add_up(batches):
    """The block's share of each subtree's leaves and saved tokens."""
    for batch in batches:
        if not batch.num_rows:
            continue
        block = _Block(batch)
        own = batch.column("own")
        sizes = own.value_lengths().fill_null(0).to_numpy()
        # A conversation owns the deepest nodes of its path, if any.
        places = np.repeat(block.ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        bottoms = block.slots[block.ends - 1]
        up = block.table.slots(block.parents)
        up[(block.depth == 0) | ((block.depth > 1) & (block.depth % BAND == 1))] = -1  # a band's top
        by_depth = np.argsort(block.depth, kind="stable")
        levels = np.split(by_depth, np.flatnonzero(np.diff(block.depth[by_depth])) + 1)
        sums = {}
        for name in ("leaves", "saved"):
            total = np.zeros(len(block.table), np.int64)
            np.add.at(total, block.slots[places], own.flatten().field(name).to_numpy())
            np.add.at(total, bottoms, batch.column(f"{name}_below").to_numpy())
            for level in reversed(levels):
                level = level[up[level] >= 0]
                np.add.at(total, up[level], total[level])
            sums[name] = total
        yield block.result(**sums)


def _hash_ends(batches):
    """SHA-256 of each node's list of conversations, fed piece by piece."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if key != (a, b):
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _hashes(done)
    if key is not None:
        yield _hashes([(*key, digest.hexdigest())])


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), row)) for row in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def _band(depth: Column) -> Column:
    return F.floor(F.greatest(depth - 1, F.lit(0)) / BAND).cast("int")


def _xor(values: str) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``place`` (from 0, without gaps), ``turn_key`` and
    ``words``, as ``number_turns`` gives them. ``conv_ids`` lists all conversations
    where some have no turn; these count for the root, the beginning of no turns.

    ``conv_id`` is the smallest conversation with this beginning, so ``conv_id`` and
    ``depth`` also name the node's last turn; ``parent_conv_id`` is that of the
    beginning one turn shorter. ``n_convs`` conversations start with it. Over a
    node's subtree, itself included, ``n_leaves`` counts the nodes without children
    and ``saved_tokens`` the words that need not be processed again when each node
    is processed once. ``ends_sha256`` is the SHA-256 of the ascending, comma-joined
    ids of the conversations that end there. No conversations give no rows.
    """
    ids = turns.select("conv_id").distinct() if conv_ids is None else conv_ids.select("conv_id").distinct()
    depth = F.col("place") + 1
    rows = turns.select("conv_id", depth.cast("int").alias("depth"), F.xxhash64(depth, "turn_key").alias("a"),
                        F.xxhash64("turn_key", depth).alias("b"), "words")
    none = F.lit(0).cast("long")
    rows = rows.unionByName(ids.select("conv_id", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"),
                                       F.lit(0).alias("words")))
    # Dealt by band as well, so a long conversation does not gather in one task.
    bands = materialize(rows.withColumn("band", _band(F.col("depth"))).repartition("conv_id", "band")
                        .groupBy("conv_id", "band")
                        .agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words"))).cast(_PATHS).alias("turns")),
                        "conversation-bands")
    long_ones = bands.where("band > 0").select("conv_id").distinct()
    long_bands = bands.join(long_ones, "conv_id", "left_semi")
    by_band = Window.partitionBy("conv_id").orderBy("band")
    above = by_band.rowsBetween(Window.unboundedPreceding, -1)
    entry = long_bands.select("conv_id", "band", F.bit_xor(_xor("turns.a")).over(above).alias("entry_a"),
                              F.bit_xor(_xor("turns.b")).over(above).alias("entry_b"))
    paths = bands.join(entry, ["conv_id", "band"], "left").fillna(0, ["entry_a", "entry_b"])

    counted = paths.mapInArrow(_count, "a long, b long, depth int, parent_a long, parent_b long, words int, "
                                       "n_convs long, conv_id long")
    nodes = materialize(counted.groupBy("a", "b", "depth", "parent_a", "parent_b")
                        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                             F.min("words").alias("words")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "trie-nodes")

    own = (nodes.select("conv_id", _band(F.col("depth")).alias("band"), "depth",
                        (F.col("n_children") == 0).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
           .repartition("conv_id", "band").groupBy("conv_id", "band")
           .agg(F.sort_array(F.collect_list(F.struct("depth", "leaves", "saved"))).alias("own"),
                F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
    below = by_band.rowsBetween(1, Window.unboundedFollowing)
    handed_up = (long_bands.select("conv_id", "band").join(own.drop("own"), ["conv_id", "band"], "left")
                 .select("conv_id", "band", F.sum("leaves").over(below).alias("leaves_below"),
                         F.sum("saved").over(below).alias("saved_below")))
    valued = (paths.join(own.select("conv_id", "band", "own"), ["conv_id", "band"], "left")
              .join(handed_up, ["conv_id", "band"], "left").fillna(0, ["leaves_below", "saved_below"]))
    sums = (valued.mapInArrow(_add_up, "a long, b long, leaves long, saved long").groupBy("a", "b")
            .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    ends = rows.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    # Short sorted lists first, so that a node where many conversations end has few rows.
    lists = ends.groupBy("a", "b", F.shiftright("conv_id", 12).alias("ids_from")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashes = (lists.repartition("a", "b").sortWithinPartitions("a", "b", "ids_from").select("a", "b", "ids")
              .mapInArrow(_hash_ends, "a long, b long, ends_sha256 string"))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, ["a", "b"]).join(hashes, ["a", "b"], "left")
            .join(parents, ["parent_a", "parent_b", "depth"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
