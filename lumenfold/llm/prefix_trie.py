"""Prefix trie of conversations: what they share from the start, and how much text that saves.

Conversations are collapsed as wholes first: those with the same turns become one weighted sequence
with a list of the conversations that end there. Only distinct sequences are then cut into
prefixes, so a conversation that a third of the corpus repeats costs no more than any other. A
sequence that is a proper prefix of another is no leaf; an anti-join finds the leaves. Summing the
sequences' weights by prefix gives the nodes of the trie.

A node is a list of (role, text) turns from the first one on; the root has none. Null roles and texts
count as empty. Rows without a conv_id are left out. An empty table has no nodes. Other columns
are ignored.

What runs along a conversation is first formed within blocks of ``BLOCK`` turns and then over the
blocks, so that no task has to take a conversation of any length at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.session import scratch_path

BLOCK = 1_024
ID_BITS = 16


def placed(conversations: DataFrame) -> DataFrame:
    """conv_id, place, role and text: the place of each turn in its conversation, from 1 on.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.floor(F.col("turn") / BLOCK).alias("block"), "turn",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
    )
    rows = rows.withColumn("block", F.coalesce("block", F.lit(-(2**63))))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").count().select(
        "conv_id", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    inside = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    return rows.withColumn("inside", inside).join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("before") + F.col("inside")).alias("place"), "role", "text"
    )


def _prefix_keys(turns: DataFrame) -> DataFrame:
    """``turns`` with the combined hashes of all turns up to each, as key1 and key2."""
    keys = ("key1", "key2")
    inner = Window.partitionBy("conv_id", "block").orderBy("place")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = rows.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in keys]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(k).over(before), F.lit(0)).alias(f"before_{k}") for k in keys]
    )
    rows = rows.select("*", *[F.bit_xor(f"own_{k}").over(inner).alias(k) for k in keys]).join(blocks, ["conv_id", "block"])
    return rows.withColumns({k: F.col(k).bitwiseXOR(F.col(f"before_{k}")) for k in keys}).select(*turns.columns, *keys)


def _sum_from_here(paths: DataFrame, column: str) -> DataFrame:
    """``paths`` with ``column`` replaced by its sum from each turn to the end of the conversation."""
    inner = Window.partitionBy("conv_id", "block").orderBy(F.desc("place"))
    after = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    rows = paths.withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum(column).alias("own")).select(
        "conv_id", "block", F.coalesce(F.sum("own").over(after), F.lit(0)).alias("after")
    )
    rows = rows.withColumn(column, F.sum(column).over(inner)).join(blocks, ["conv_id", "block"])
    return rows.withColumn(column, F.col(column) + F.col("after")).select(*paths.columns)


def _hash_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per sequence from rows (sequence, range, ids) sorted by both; holds one row's ids."""
    current, digest = None, None
    for batch in batches:
        done = []
        for sequence, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if sequence != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = sequence, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield _digests(done)
    if current is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["sequence", "ends_sha256"]
    )


def _ends(members: DataFrame) -> DataFrame:
    """Each sequence's ends_sha256, from rows (conv_id, sequence).

    Ids are gathered by ranges of 2 ** ``ID_BITS``, which bounds each list however many there are;
    the digest then reads a sequence's ranges in order.
    """
    ranges = members.groupBy("sequence", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    return ranges.repartition("sequence").sortWithinPartitions("sequence", "range").mapInArrow(
        _hash_of_ends, "sequence bigint, ends_sha256 string"
    )


def nodes(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """The trie's nodes, from the ids of all ``conversations`` and their ``turns`` as :func:`placed` gives them.

    conv_id: smallest member, depth; parent_conv_id: the parent's conv_id; n_convs: conversations
    that start with the node; n_children; n_leaves: childless nodes below it, or itself; saved_tokens:
    bytes of last texts, of it and all lower nodes, that would be stored once instead of for every
    member; ends_sha256: digest of the comma-joined ids of the conversations that end here, ascending.
    """
    spark = turns.sparkSession
    folder = scratch_path(spark, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    key = ["key1", "key2"]
    # A turn is hashed with its place, so a prefix is told by the combination of its turns' hashes.
    marks = [F.xxhash64(F.lit(i), "place", "role", "text").alias(f"own_key{i}") for i in (1, 2)]
    turns = turns.select("conv_id", "place", F.octet_length("text").cast("bigint").alias("bytes"), *marks)
    whole = turns.groupBy("conv_id").agg(
        F.bit_xor("own_key1").alias("key1"), F.bit_xor("own_key2").alias("key2"), F.max("place").alias("length")
    )
    ids = conversations.select("conv_id").where("conv_id is not null").distinct()
    whole = stored(ids.join(whole, "conv_id", "left").fillna(0), "conversations")
    sequences = stored(
        whole.groupBy(*key, "length").agg(F.min("conv_id").alias("sequence"), F.count(F.lit(1)).alias("weight")), "sequences"
    )
    ends = _ends(whole.join(sequences, [*key, "length"]).select("conv_id", "sequence"))
    ends = stored(sequences.join(ends, "sequence").select(*key, F.col("length").alias("depth"), "ends_sha256"), "ends")

    one_each = turns.join(sequences.select(F.col("sequence").alias("conv_id"), "weight", "length"), "conv_id")
    prefixes = stored(_prefix_keys(one_each), "prefixes")
    inner = prefixes.where("place < length").select(*key).distinct()
    leaves = sequences.where("length > 0").join(inner, key, "left_anti")
    leaves = leaves.select(F.col("sequence").alias("conv_id"), F.lit(1).cast("bigint").alias("leaf"))
    parent = [F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"parent_{k}") for k in key]
    found = stored(
        prefixes.select("*", *parent).groupBy(*key).agg(
            F.min("conv_id").alias("first"), F.min("place").alias("depth"), F.sum("weight").alias("n_convs"),
            F.min("parent_key1").alias("parent_key1"), F.min("parent_key2").alias("parent_key2"),
        ),
        "nodes",
    )
    # What a node saves is counted on one path, that of its smallest member.
    saving = F.when(F.col("first") == F.col("conv_id"), (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)
    paths = prefixes.join(found.select(*key, "first", "n_convs"), key).select("conv_id", "place", *key, saving.alias("saved"))
    below = _sum_from_here(paths, "saved").join(leaves, "conv_id", "left").groupBy(*key).agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    members = sequences.select(F.col("sequence").alias("first"), F.col("weight").alias("n_convs"))
    top = below.join(found.where("depth = 1").select(*key), key).select("n_leaves", "saved_tokens")
    root = members.unionByName(top, allowMissingColumns=True).agg(
        F.min("first").alias("first"), F.sum("n_convs").alias("n_convs"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    root = root.where("first is not null").select("*", *[F.lit(0).cast("bigint").alias(name) for name in (*key, "depth")])
    every = found.join(below, key).unionByName(root, allowMissingColumns=True)
    children = found.groupBy(F.col("parent_key1").alias("key1"), F.col("parent_key2").alias("key2")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    above = every.select(F.col("key1").alias("parent_key1"), F.col("key2").alias("parent_key2"), F.col("first").alias("parent_conv_id"))
    return (
        every.join(above, ["parent_key1", "parent_key2"], "left").join(children, key, "left").join(ends, [*key, "depth"], "left")
        .select(
            F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
