"""Near-duplicate documents: every pair whose word 5-grams have a Jaccard similarity of 0.75 or more.

The overlap of two documents is an entry of a sparse matrix product: the document by n-gram
incidence matrix times its transpose. Only entries that can reach the threshold are computed:

1. *First columns.* Each document orders its n-grams from rare to frequent. Two documents that
   reach the threshold must share one of the first ones, as many as the document's size leaves
   room for differences. The product over these columns alone gives the candidates.
2. *Bounds.* Candidates are discarded whose sizes differ too much, or whose count over the first
   columns is too low for the columns that are left.
3. *Other columns.* For the rest the overlap is accumulated over blocks of columns and given up
   as soon as the n-grams still to come can't lift it over the bound.

Columns of documents that have too few of them in common are dropped, and columns of the same documents
become one that counts as many.

All pairs within a group of copies are never formed. Documents with the same n-grams are one
row of the matrix, named by a 64-bit hash of their set. Documents that share a column are first
compared with a few of them, its *leaders*. Those that are then still in another component than
most on one of their columns *visit* that largest one, and those that remain apart every other
component found there: blocks of visitors are multiplied with blocks of members, and each visitor
returns at most one link a block. Comparisons and links left out lie within a component, so no
component changes.

The order of n-grams comes from counts over all documents and decides how much work is done,
never what is found, so the ``MAX_FREQUENT`` most frequent ones are enough.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z in lower case. A
text of one to four words has a single n-gram, all its words. Null, empty and blank texts have
none and are linked with nothing. N-grams are compared by 64-bit hashes. Rows with a null id
are linked with nothing. Rows that repeat an id are documents of their own, in the component of
that id. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenfold.llm.batches import Memo, text_slices
from lumenfold.llm.components import components
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

GRAM_WORDS = 5
PERCENT = 75
MAX_FREQUENT = 1_000_000
FREQUENT = 8
COUNT_GRAMS = 4_000_000
COUNT_RANGES = 4096
COLUMN_BLOCKS = 4
LEADERS = 4
BLOCK_GRAMS = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)

_word_hash = Memo(lambda word: hashlib.blake2b(word, digest_size=8).digest(), 200_000)


def grams(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams."""
    words = np.frombuffer(b"".join(map(_word_hash.__getitem__, (text or "").encode().lower().split())), np.uint64)
    if not len(words):
        return words
    size = min(GRAM_WORDS, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * _ODD + words[i : i + len(out)]
    out = np.sort((out ^ (out >> np.uint64(32))) * _ODD)
    return out[np.concatenate([[True], out[1:] != out[:-1]])]


def _unpacked(text: bytes) -> np.ndarray:
    """The n-grams of a compressed text. Texts are what tasks exchange: they take far less room than hashes."""
    return grams(zstandard.decompress(text).decode())


def _node(own: np.ndarray) -> int:
    """The name of a set of n-grams."""
    return int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little", signed=True)


def _short(own: np.ndarray) -> np.ndarray:
    """32 bits of each hash: enough to count n-grams by, as counts only decide their order."""
    return (own >> np.uint64(32)).astype(np.uint32)


def _bound(size: np.ndarray | int) -> np.ndarray | int:
    """The smallest overlap with any set that lets a set of ``size`` reach the threshold."""
    return -(-size * PERCENT // 100)


def frequent_grams(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted short hashes (see :func:`_short`) of the most frequent n-grams and their counts.

    Every n-gram counts, however thinly it is spread: one that a few dozen of many documents quote
    is rare in each task. Tasks pass on runs of hashes cut into ``COUNT_RANGES`` ranges, which takes
    far less room than a row for each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, np.ndarray] = {}

        def ranges() -> pa.RecordBatch:
            every = np.sort(np.concatenate(list(seen.values())))
            edges = np.arange(COUNT_RANGES + 1) * (2**32 // COUNT_RANGES)
            ends = pa.array(np.searchsorted(every, edges) * every.itemsize, pa.int32())
            hashes = pa.Array.from_buffers(pa.binary(), COUNT_RANGES, [None, ends.buffers()[1], pa.py_buffer(every)])
            return pa.RecordBatch.from_arrays([pa.array(range(COUNT_RANGES), pa.int32()), hashes], ["range", "hashes"])

        held = 0
        for batch in text_slices(batches):
            for text in batch.column(0).to_pylist():
                own = grams(text)
                seen[hashlib.blake2b(own, digest_size=16).digest()] = _short(own)  # equal sets count once
                held += len(own)
            if held > COUNT_GRAMS:
                yield ranges()
                seen, held = {}, 0
        if held:
            yield ranges()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []

        def counted() -> pa.RecordBatch:
            every, counts = np.unique(np.concatenate(parts), return_counts=True)
            often = counts >= FREQUENT
            return pa.RecordBatch.from_arrays(
                [pa.array(every[often], pa.int64()), pa.array(counts[often], pa.int64())], ["gram", "documents"]
            )

        for batch in batches:
            for place, hashes in zip(*(column.to_pylist() for column in batch.columns)):
                if place != last and parts:
                    yield counted()
                    parts = []
                last = place
                parts.append(np.frombuffer(hashes, np.uint32))
        if parts:
            yield counted()

    top = (
        docs.select("text")
        .mapInArrow(cut, "range int, hashes binary")
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(count, "gram bigint, documents bigint")
        .orderBy(F.desc("documents"), "gram")
        .limit(MAX_FREQUENT)
        .toArrow()
    )
    hashes = top["gram"].to_numpy().astype(np.uint32)
    order = np.argsort(hashes)
    return hashes[order], top["documents"].to_numpy()[order]


def _first_columns(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, text_hash, size, node (a hash of its whole set) and the n-grams it is found by.

    A task gives the n-grams of each node once, with its first document that has an id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_grams(docs))

    def first(own: np.ndarray) -> np.ndarray:
        hashes, counts = shared.value
        wanted = len(own) - _bound(len(own)) + 1 if len(own) else 0
        if len(hashes):
            short = _short(own)
            at = np.minimum(np.searchsorted(hashes, short), len(hashes) - 1)
            weight = np.where(hashes[at] == short, counts[at], 0)
            own = own[np.argsort(weight, kind="stable")]
        return own[:wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in text_slices(batches):
            sizes, nodes, heads = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = grams(text)
                node = _node(own)
                sizes.append(len(own))
                nodes.append(node)
                if doc_id is None or node in given:
                    heads.append(own[:0])
                else:
                    heads.append(first(own))
                    given.add(node)
            ends = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(heads).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists],
                ["doc_id", "text_hash", "size", "node", "first"],
            )

    return docs.select("doc_id", "text", text_hash()).mapInArrow(
        run, "doc_id bigint, text_hash bigint, size bigint, node bigint, first array<bigint>"
    )


def _shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of distinct-or-repeated rows (gram, node, size) sorted by gram and node, each pair of gram and
    node once, without the grams of a single node. Holds one row besides the current batch."""
    last, passed = np.zeros((3, 0), np.int64), True
    for batch in batches:
        rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])[: rows.shape[1]]
        rows = rows[:, new]
        if not rows.shape[1]:
            continue
        again = np.concatenate([[False], rows[0, 1:] == rows[0, :-1]])
        wanted = again | np.concatenate([again[1:], [False]])
        if last.shape[1] and passed:
            wanted[0] = False
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows[:, wanted]], batch.schema.names)
        passed = bool(again[-1]) or (rows.shape[1] == 1 and bool(last.shape[1]) and passed)
        last = rows[:, -1:]


def _comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (gram, node, size, held) sorted by gram and size, those of nodes that may be linked on the gram.

    ``held`` is the number of a node's rows. Two documents share at least ``_fewest_common`` of them,
    so that few rows leave only partners of nearly the smallest or the largest size that fits.
    Grams of the same nodes, such as those of a quoted passage, get the same name. Grams that may go on
    in another batch stay as they are.
    """
    share = PERCENT / 100
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, node, size, held = (column.to_numpy() for column in batch.columns)
        place = np.cumsum(np.concatenate([[False], gram[1:] != gram[:-1]]))
        whole = (place > 0) & (place < place[-1])
        slack = held * (1 + share) / share
        below = np.minimum(size, np.floor(size * share + slack)).astype(np.int64)
        above = np.maximum(size, np.ceil((size - slack) / share)).astype(np.int64)
        ranges = [(_bound(size), below), (above, size * 100 // PERCENT)]
        kept, before = np.ones(len(gram), bool), -1
        while before != (before := int(kept.sum())):
            sizes = (place << 32 | size)[kept]
            others = -1 * (below == size) - (above == size)  # a node is no partner of its own
            for low, high in ranges:
                ends = np.searchsorted(sizes, place << 32 | high, "right")
                others += np.maximum(ends - np.searchsorted(sizes, place << 32 | low), 0)
            kept &= (others > 0) | ~whole
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        name = np.where(whole, np.add.reduceat(np.where(kept, node, 0), starts)[place], gram)  # nodes are hashes
        yield pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (name, node, size)], ["gram", "node", "size"])


def _overlaps(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold, adding up their overlap block by block."""
    need = -(-PERCENT * (len(a) + len(b)) // (100 + PERCENT))
    edges = (np.arange(1, COLUMN_BLOCKS) * (2**64 // COLUMN_BLOCKS)).astype(np.uint64)
    cuts_a, cuts_b = ([0, *np.searchsorted(x, edges), len(x)] for x in (a, b))
    overlap = 0
    for i in range(COLUMN_BLOCKS):
        if overlap + min(len(a) - cuts_a[i], len(b) - cuts_b[i]) < need:
            return False
        both = np.sort(np.concatenate([a[cuts_a[i] : cuts_a[i + 1]], b[cuts_b[i] : cuts_b[i + 1]]]))
        overlap += int((both[1:] == both[:-1]).sum())
    return overlap >= need


class Incidence:
    """A block of documents as a sparse matrix by columns, to be multiplied with other documents."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray]):
        self.nodes, self.sizes = np.array(nodes, np.int64), np.array([len(own) for own in sets])
        columns = np.concatenate(sets)
        order = np.argsort(columns)
        self.columns, self.rows = columns[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def linked(self, own: np.ndarray) -> np.ndarray:
        """The nodes that reach the threshold with the set ``own``."""
        small, large = np.minimum(self.sizes, len(own)), np.maximum(self.sizes, len(own))
        if not (small * 100 >= large * PERCENT).any():
            return self.nodes[:0]
        first, last = (np.searchsorted(self.columns, own, side) for side in ("left", "right"))
        found = last - first
        entries = np.repeat(last - np.cumsum(found), found) + np.arange(found.sum())
        overlap = np.bincount(self.rows[entries], minlength=len(self.nodes))
        return self.nodes[overlap * (100 + PERCENT) >= (self.sizes + len(own)) * PERCENT]


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link (a, b) for each visitor that has any in a block.

    Rows (group, i, j, visits, node, packed) come sorted by the first four, so a block's members
    are complete when its first visitor comes. Holds one block of members.
    """
    block, nodes, sets, matrix = None, [], [], None
    for batch in text_slices(batches, "packed"):
        a, b = [], []
        for *place, visits, node, packed in zip(*(column.to_pylist() for column in batch.columns)):
            if place != block:
                block, nodes, sets, matrix = place, [], [], None
            if not visits:
                nodes.append(node)
                sets.append(_unpacked(packed))
                continue
            if not nodes:  # members are spread by hash, so a block may have none
                continue
            matrix = matrix or Incidence(nodes, sets)
            others = matrix.linked(_unpacked(packed))
            if len(others):
                a.append(node)
                b.append(int(others[0]))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _linked(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that reach the threshold; ``rows`` holds each node's compressed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "packed_a"):
            sets = ((_unpacked(text) for text in batch.column(i).to_pylist()) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array([_overlaps(a, b) for a, b in zip(*sets)], pa.bool_()))

    sides = [rows.select(F.col("node").alias(x), F.col("packed").alias(f"packed_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "packed_a", "packed_b").mapInArrow(
        run, "a bigint, b bigint"
    )


def _sizes_fit() -> Column:
    return F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT


def _fewest_common(size: Column, other: Column) -> Column:
    """How many n-grams two documents that reach the threshold must both be found by, at least.

    All common n-grams up to the end of one side's first columns are among those, so the columns
    left on that side bound the rest of the overlap.
    """
    need = F.ceil((size + other) * PERCENT / (100 + PERCENT))
    return need - F.ceil(F.greatest(size, other) * PERCENT / 100) + 1


def _candidates(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) that can reach the threshold, from rows with the number (weight) of n-grams both are found by."""
    fitting = pairs.where(_sizes_fit()).groupBy("a", "b", "size_a", "size_b").agg(F.sum("weight").alias("common"))
    return fitting.where(F.col("common") >= _fewest_common(F.col("size_a"), F.col("size_b"))).select("a", "b")


def _ordered(x: str, size_x: str, y: str, size_y: str) -> list[Column]:
    """Columns a, b, size_a, size_b of a pair, the smaller node first."""
    first = F.col(x) < F.col(y)
    sizes = [F.when(first, F.col(i)).otherwise(F.col(j)) for i, j in ((size_x, size_y), (size_y, size_x))]
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b"), sizes[0].alias("size_a"), sizes[1].alias("size_b")]


def _apart(members: DataFrame) -> DataFrame:
    """Those of rows (gram, node, size, weight, group) whose n-gram several groups share."""
    gram = Window.partitionBy("gram")
    ends = members.select("*", F.min("group").over(gram).alias("least"), F.max("group").over(gram).alias("most"))
    return ends.where("least <> most").drop("least", "most")


def _visits(members: DataFrame, everyone: bool) -> DataFrame:
    """Which nodes (x, size) must be compared with which other groups, from rows (gram, node, size, group).

    A group is a struct of its number of nodes and its name, so that larger ones compare as greater.
    Of the groups that share an n-gram, the nodes of all but the largest one visit that one. With
    ``everyone`` they visit every larger one that can hold a partner by the n-grams it shares; rows
    then also have a ``weight``, the number of n-grams they stand for.
    """
    gram = Window.partitionBy("gram")
    ranked = members.withColumn("main", F.max("group").over(gram))
    fits = (F.col("size") * 100 >= F.col("smallest") * PERCENT) & (F.col("largest") * 100 >= F.col("size") * PERCENT)
    if not everyone:
        in_main = F.when(F.col("group") == F.col("main"), F.col("size"))
        sized = ranked.withColumn("smallest", F.min(in_main).over(gram)).withColumn("largest", F.max(in_main).over(gram))
        met = sized.where("group <> main").where(fits)
        return met.select(F.col("node").alias("x"), "size", F.col("main.group").alias("group")).distinct()
    # Rounding can make the bound for a size in between lower by one than for both ends.
    fewest = F.least(*(_fewest_common(F.col("size"), F.col(end)) for end in ("smallest", "largest"))) - 1
    held = F.sum("weight").over(Window.partitionBy("node")).alias("held")
    ranked = ranked.select("*", held)
    others = ranked.repartition("gram").groupBy("gram", "group").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest"), F.max("held").alias("most")
    )
    apart = ranked.where("group <> main").select(
        "gram", "size", "weight", "held", F.col("node").alias("x"), F.col("group").alias("own")
    )
    met = apart.join(others, "gram").where("group > own").where(fits & (F.least("held", "most") >= fewest))
    found = met.groupBy("x", "size", "group").agg(
        F.sum("weight").alias("common"), F.min("smallest").alias("smallest"), F.max("largest").alias("largest")
    )
    return found.where(F.col("common") >= fewest).select("x", "size", "group.group")


def _blocks(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows (group, i, j, visits, node): members i of each visited group meet its visitors j.

    Both sides are cut into blocks of about ``BLOCK_GRAMS`` n-grams, however large a group is.
    """

    def cut(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).alias(name))

    def own(node: str, n: str) -> Column:
        return F.pmod(F.xxhash64(node), F.col(n))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    counts = cut(visits, "n_j").join(cut(nodes, "n_i"), "group")
    homes = nodes.join(counts, "group").select(
        "group", own("node", "n_i").alias("i"), every("n_j").alias("j"), F.lit(False).alias("visits"), "node"
    )
    return homes.union(
        visits.join(counts, "group").select("group", every("n_i").alias("i"), own("x", "n_j").alias("j"), F.lit(True), "x")
    )


def text_hash() -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64("text").alias("text_hash")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, text_hash, n_grams and component_id, the smallest doc_id it is linked with."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    first = stored(_first_columns(docs), "sets")
    sets = first.drop("first")
    usable = sets.where("size > 0 and doc_id is not null")
    named = usable.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"), F.min("size").alias("size"))
    columns = first.where("size > 0 and doc_id is not null").select(F.explode("first").alias("gram"), "node", "size")
    shared = stored(
        columns.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(
            _shared_only, "gram bigint, node bigint, size bigint"
        ),
        "shared",
    )
    # Most n-grams are shared by chance, by documents that have too few in common.
    held = F.count(F.lit(1)).over(Window.partitionBy("node")).alias("held")
    shared = stored(
        shared.select("gram", "node", "size", held).repartition("gram").sortWithinPartitions("gram", "size").mapInArrow(
            _comparable, "gram bigint, node bigint, size bigint"
        ).repartition("gram").groupBy("gram", "node", "size").agg(F.count(F.lit(1)).alias("weight")),
        "comparable",
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor()
        for batch in text_slices(batches):
            packed = pa.array([packer.compress((text or "").encode()) for text in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed], ["doc_id", "text_hash", "packed"])

    # Another row may repeat the id with another text.
    compared = named.join(shared.select("node").distinct(), "node").select("node", "row.*")
    packed = docs.select("doc_id", text_hash(), "text").mapInArrow(pack, "doc_id bigint, text_hash bigint, packed binary")
    texts = stored(packed.join(compared, ["doc_id", "text_hash"]).select("node", "packed"), "texts")

    row = F.struct("node", "size")
    picks = [F.max_by(row, F.xxhash64("node", F.lit(i))).over(Window.partitionBy("gram")) for i in range(LEADERS)]
    led = shared.repartition("gram").select("node", "size", "weight", F.array_distinct(F.array(*picks)).alias("leaders"))
    led = led.select("*", F.explode("leaders").alias("leader"))
    own_leader = F.exists("leaders", lambda x: x["node"] == F.col("node"))
    led = led.where((F.col("node") > F.col("leader.node")) | ~own_leader)
    pairs = stored(_candidates(led.select(*_ordered("leader.node", "leader.size", "node", "size"), "weight")), "candidates")
    linked = stored(_linked(pairs, texts), "links")

    for name, everyone in (("main", False), ("rest", True)):
        joined = components(linked)
        known = joined.select(F.col("id").alias("node"), F.col("component").alias("group"))
        totals = known.groupBy("group").agg(F.count(F.lit(1)).alias("total"))
        known = known.join(totals, "group").select("node", F.struct("total", "group").alias("group"))
        alone = F.struct(F.lit(1).cast("bigint").alias("total"), F.col("node").alias("group"))
        group = F.coalesce("group", alone).alias("group")
        members = stored(_apart(shared.join(known, "node", "left").select("gram", "node", "size", "weight", group)), f"{name}-apart")
        shared = members.select("gram", "node", "size", "weight")  # groups only grow, so the others have nothing left to compare
        sizes = named.join(known, "node", "left").select("node", "size", group).select("node", "size", "group.group")
        blocks = stored(_blocks(_visits(members, everyone), sizes), f"{name}-blocks")
        met = (
            blocks.join(texts, "node")
            .select("group", "i", "j", "visits", "node", "packed")
            .repartition("group", "i", "j")
            .sortWithinPartitions("group", "i", "j", "visits")
            .mapInArrow(_multiply, "a bigint, b bigint")
        )
        linked = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).union(stored(met, f"{name}-links"))
    found = components(linked).select(F.col("id").alias("node"), "component")
    grouped_sets = usable.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped_sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    joined = grouped_sets.join(smallest, "component").select(
        "doc_id", "text_hash", F.col("size").alias("n_grams"), "component_id"
    )
    return joined.union(sets.where("size = 0 or doc_id is null").select("doc_id", "text_hash", "size", "doc_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with each document's number of distinct 5-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")
