"""Groups words that are one edit apart, such as misspellings, under their most frequent form.

The words form a trie kept as a table of edges, each labelled with the characters up to the next
node: a place where words part or one ends. Every word then walks the whole trie at once, as a
frontier of states (word, node, rest of the word, edits). A round joins the frontier with the edges
that leave its nodes; edges are stored by level, so that each round reads only its own. A state
without an edit may follow an edge that agrees with the rest of the word, has one character more, or
one other character that is greater; after that, only edges that agree. States that reach the end of a word with one edit and nothing left are pairs of neighbours,
each found from one side only. As nodes are where words part, a long word takes few rounds.

Near the first node many edges leave each other one, so edits are not allowed in the first half of a
word. Those are found by the same words spelled backwards, which have a first node of their own. An
edge also carries a bit mask of the letter pairs that follow it, and a state with an edit goes on
only where the next letters of its word may follow.

A first node has at most one edge per letter, so their edges are broadcast. A word is told by a
128-bit hash. Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z is lower-cased. Null texts hold no
words. Without words the result is empty. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumenfold.llm.batches import text_slices
from lumenfold.session import scratch_path

MIN_LETTERS = 5
MIN_COUNT = 3
COUNTED = 500_000
GATHERED = 100_000
AHEAD = 2
FORTH, BACK = ">", "<"
_WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)


def words(texts: DataFrame) -> DataFrame:
    """Words (word, n) of at least ``MIN_LETTERS`` letters that occur at least ``MIN_COUNT`` times in ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"]
            )

        for batch in text_slices(batches):
            for text in batch.column(0).to_pylist():
                if text:
                    # Bytes are lower-cased in A-Z only.
                    seen.update(_WORD.findall(text.encode().lower().decode()))
            if len(seen) > COUNTED:
                yield counted()
                seen.clear()
        yield counted()

    found = texts.select("text").mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each spelling's prefixes from its mark on: (id, place, key, the next letters, none at the end, the first one's code).

    A key is the hash of the prefix; that of the whole spelling is its id.
    """
    ids, places, keys, following, codes = [], [], [], [], []

    def gathered() -> pa.RecordBatch:
        columns = [pa.array(ids, pa.binary()), pa.array(places, pa.int32()), pa.array(keys, pa.binary())]
        columns += [pa.array(following, pa.string()), pa.array(codes, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["id", "place", "key", "next", "code"])

    for batch in batches:
        for spelled in batch.column(0).to_pylist():
            state = hashlib.md5(usedforsecurity=False)
            for place, letter in enumerate(spelled, 1):
                state.update(letter.encode())
                keys.append(state.digest())
                following.append(spelled[place : place + AHEAD])
            ids += [keys[-1]] * len(spelled)
            places += range(1, len(spelled) + 1)
            codes += [*map(ord, spelled[1:]), 0]
            if len(keys) > GATHERED:
                yield gathered()
                for column in (ids, places, keys, following, codes):
                    column.clear()
    yield gathered()


def _id(word: Column) -> Column:
    return F.unhex(F.md5(word.cast("binary")))


def _bit(letters: Column) -> Column:
    """One of 64 bits for the first letters of a text."""
    place = F.pmod(F.hash(F.substring(letters, 1, AHEAD)), F.lit(64))
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _edges(spellings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """The trie's edges (level, node, first, label, child, ahead).

    ``label`` leads on to ``child`` and starts with ``first``; ``ahead`` has the bits of what follows.
    ``level`` is the number of edges before ``node``.
    """
    # Numbers, unlike texts, are aggregated without sorting.
    nodes = prefixes.groupBy("key").agg(
        F.min("code").alias("least"), F.max("code").alias("most"), F.min("place").alias("depth"), F.bit_or(_bit(F.col("next"))).alias("ahead")
    )
    nodes = nodes.where("depth = 1 or least = 0 or least <> most").select("key", "ahead")
    stops = prefixes.select("id", "place", "key").join(nodes, "key")
    along = Window.partitionBy("id").orderBy("place")
    following = F.lead(F.struct("place", "key", "ahead")).over(along)
    steps = stops.select("*", following.alias("to"), (F.row_number().over(along) - 1).alias("level")).where("to is not null").join(spellings.select("id", "spelled"), "id").select(
        "level", F.col("key").alias("node"), F.col("to.key").alias("child"), F.col("to.ahead").alias("ahead"),
        F.substring("spelled", F.col("place") + 1, F.col("to.place") - F.col("place")).alias("label"),
    )
    # Words that share an edge agree on it.
    return steps.distinct().withColumn("first", F.substring("label", 1, 1))


def _after(taken: Column) -> Column:
    return F.substring("rest", taken + 1, F.length("rest")).alias("rest")


def _moved(met: DataFrame) -> DataFrame:
    """Where words without an edit so far, met with edges as (id, rest, exact, label, child, ahead), can go on to.

    The next ``exact`` letters may not be edited.
    """
    size = F.length("label")
    left = F.greatest(F.col("exact") - size, F.lit(0)).alias("exact")
    ways = [F.when(F.startswith("rest", "label"), F.struct(_after(size), left, F.lit(0).alias("edits")))]
    agree = (size >= F.col("exact")) & (F.substring("rest", F.lit(1), F.col("exact")) == F.substring("label", F.lit(1), F.col("exact")))
    for more in (-1, 0):  # the word lacks a letter of the edge, or has a smaller one
        taken = F.substring("rest", F.lit(1), size + more)
        follows = _bit(_after(size + more)).bitwiseAND(F.col("ahead")) != 0
        fits = agree & (F.length(taken) == size + more) & follows & (taken < F.col("label") if more == 0 else F.lit(True))
        fits = fits & (F.levenshtein(taken, "label", 1) == 1)
        ways.append(F.when(fits, F.struct(_after(size + more), left, F.lit(1).alias("edits"))))
    reached = met.select("id", F.col("child").alias("node"), F.explode(F.array(*ways)).alias("to"))
    return reached.where("to is not null").select("id", "node", "to.*")


def neighbours(counted: DataFrame) -> DataFrame:
    """Pairs (id, near) of the words in ``counted`` (id, word) that are one edit apart, both ways round."""
    spark = counted.sparkSession
    folder = scratch_path(spark, "spelling-trie")

    def stored(rows: DataFrame, name: str, *parts: str) -> DataFrame:
        rows.write.partitionBy(*parts).parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # Of n letters, the first n / 2 are exact one way and the others the other way: one edit leaves either whole.
    half = F.floor(F.length("word") / 2).cast("int")
    forth = F.struct(F.lit(FORTH).alias("mark"), F.col("word").alias("rest"), half.alias("exact"))
    back = F.struct(F.lit(BACK).alias("mark"), F.reverse("word").alias("rest"), (F.length("word") - half).alias("exact"))
    spellings = counted.select(F.col("id").alias("word_id"), F.explode(F.array(forth, back)).alias("way")).select("word_id", "way.*")
    spellings = spellings.withColumn("spelled", F.concat("mark", "rest")).withColumn("id", _id(F.col("spelled")))
    prefixes = stored(spellings.select("spelled").mapInArrow(_prefixes, "id binary, place int, key binary, next string, code int"), "prefixes")
    edges = stored(_edges(spellings, prefixes), "edges", "level")
    states = spellings.select(F.col("word_id").alias("id"), _id(F.col("mark")).alias("node"), "rest", "exact", F.lit(0).alias("edits"))
    rounds, found = 0, []
    while not states.isEmpty():
        # After n rounds every state is n edges away from a first node.
        leaving = edges.where(F.col("level") == rounds)
        leaving = leaving if rounds else F.broadcast(leaving)
        fresh, edited = states.where("edits = 0"), states.where("edits = 1")
        first = F.substring("rest", 1, 1).alias("first")
        # Only words past their exact part meet every edge of a node, and there few edges leave one.
        columns = ["id", "rest", "exact", "label", "child", "ahead"]
        begun = fresh.where("exact > 0").select("*", first).join(leaving, ["node", "first"]).select(*columns)
        moved = _moved(begun.union(fresh.where("exact = 0").join(leaving, "node").select(*columns)))
        agreeing = edited.select("*", first).join(leaving, ["node", "first"]).where(F.startswith("rest", "label"))
        agreeing = agreeing.where(_bit(_after(F.length("label"))).bitwiseAND(F.col("ahead")) != 0)
        agreeing = agreeing.select("id", F.col("child").alias("node"), _after(F.length("label")), "exact", "edits")
        moved = stored(moved.union(agreeing), f"round-{rounds}")
        found.append(moved.where("edits = 1 and rest = ''").select("id", "node"))
        states, rounds = moved.where("edits = 0 or rest <> ''"), rounds + 1
    if not found:
        return counted.select("id", F.col("id").alias("near"))
    ends = spellings.select(F.col("id").alias("node"), F.col("word_id").alias("near"))
    pairs = reduce(DataFrame.union, found).join(ends, "node").select("id", "near")
    return pairs.union(pairs.select("near", "id")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends. Each round doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if links.where("next is not null").isEmpty():
            return links.select("word", "root")
        links = links.drop("next")


def variants(counted: DataFrame) -> DataFrame:
    """Every word of ``counted`` (word, n) with its form, the chain's root, and its neighbours' count.

    The form is the neighbour with the largest n, of equal ones the first in code-point order, if
    that is at least twice the word's own; else null. form_n is its n. A word without form is its root.
    """
    folder = scratch_path(counted.sparkSession, "spelling")
    counted.select(_id(F.col("word")).alias("id"), "word", "n").write.parquet(f"{folder}/words")
    counted = counted.sparkSession.read.parquet(f"{folder}/words")
    others = counted.select(F.col("id").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    best = neighbours(counted).join(others, "near").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    )
    form_n = -F.col("best.less")
    frequent = form_n >= 2 * F.col("n")
    described = counted.join(best, "id", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, form_n).alias("form_n"),
    ).checkpoint()
    roots = _roots(described.where("form is not null").select("word", "form"))
    return described.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
