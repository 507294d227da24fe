"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its distinct words and their first four to eight letters, so that inflected
forms of one stem share features, hashed to ``DIMENSIONS`` places. The score is the
logistic function of a sum of weights plus, for every pair of features, the product of their
factor vectors. Pairs let the model tell a word that is harmless alone from the same word next
to another one, which weights alone can't.

The model is trained on at most ``TRAINING_DOCUMENTS`` labelled texts, picked by a hash of their
ids. Most words say nothing about toxicity but would still be fitted to the few toxic texts. So only
features get weights that occur in ``MIN_DOCUMENTS`` training texts or more and whose share among toxic ones differs from
that among the others by more than ``MIN_DEVIATIONS`` standard errors. These get factors too, and so
do all features in a share of ``PAIRED_SHARE`` of the training texts or more, because words that say
nothing alone may do so in pairs. Tasks count the features, so only those with weights or factors are
collected to the driver. Training is deterministic.

Nothing but the text enters a score. Null and empty texts have no features and score low. Without
any labelled row, every text scores 0.5. Rows with repeated or null ids are scored like others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenfold.llm.batches import Memo, text_slices
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

DIMENSIONS = 1 << 20
FACTORS = 4
TRAINING_DOCUMENTS = 20_000
MIN_DOCUMENTS = 4
MIN_DEVIATIONS = 4
PAIRED_SHARE = 0.02
STEM_LETTERS = range(4, 9)
EPOCHS = 12
RATE = 0.2
DECAY = 1e-5
THRESHOLD = 0.7
_TERM = re.compile(r"\w+")


def _places(word: str) -> bytes:
    terms = [word, *(word[:n] + "*" for n in STEM_LETTERS if n < len(word))]
    return np.array([zlib.crc32(t.encode()) % DIMENSIONS for t in terms], np.int32).tobytes()


_memo = Memo(_places, 500_000)


def features(text: str | None, places: Memo = _memo) -> np.ndarray:
    """Sorted distinct feature places of a text."""
    words = set(_TERM.findall((text or "").lower()))
    return np.unique(np.frombuffer(b"".join(map(places.__getitem__, words)), np.int32))


@dataclass
class Model:
    """``bias``, and a weight and ``FACTORS`` factors for each of the sorted ``places`` that count.

    Only a small part of all places does, so a model takes little room wherever it is kept or sent.
    """

    bias: float
    places: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def memo(self) -> Memo:
        """Per word the rows of its places; none for most words."""
        return Memo(lambda word: _rows(self.places, np.frombuffer(_places(word), np.int32)).tobytes(), 500_000)

    def score_text(self, text: str | None) -> float:
        return self.score_rows(features(text, self.memo))

    def score(self, places: np.ndarray) -> float:
        return self.score_rows(_rows(self.places, places))

    def score_rows(self, rows: np.ndarray) -> float:
        """The score of a text with the features in these rows of ``weights`` and ``factors``."""
        vectors = self.factors[rows]
        total = vectors.sum(axis=0)
        pairs = 0.5 * float(total @ total - np.einsum("ij,ij->", vectors, vectors))
        margin = self.bias + float(self.weights[rows].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _rows(known: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where in the sorted ``known`` those of ``places`` are that it holds."""
    at = np.searchsorted(known, places).astype(np.int32)
    inside = at < len(known)
    at, places = at[inside], places[inside]
    return at[known[at] == places]


@dataclass
class Counts:
    """How many toxic and clean texts there are, and how many of each have the feature at each of ``places``."""

    places: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    n_toxic: int
    n_clean: int

    def telling(self) -> np.ndarray:
        """Places of features whose share differs between toxic and other texts."""
        n_toxic, n_clean = max(self.n_toxic, 1), max(self.n_clean, 1)
        share = (self.toxic + self.clean) / (n_toxic + n_clean)
        error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_clean))
        differs = np.abs(self.toxic / n_toxic - self.clean / n_clean) > MIN_DEVIATIONS * error
        return self.places[differs & (self.toxic + self.clean >= MIN_DOCUMENTS)]

    def frequent(self) -> np.ndarray:
        """Places of features of enough texts to learn from their pairs."""
        least = max(MIN_DOCUMENTS, PAIRED_SHARE * (self.n_toxic + self.n_clean))
        return self.places[self.toxic + self.clean >= least]


def _count(rows: list[np.ndarray]) -> np.ndarray:
    return np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=DIMENSIONS)


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Model:
    """Train on the features of texts with labels 1 (toxic) and 0."""
    toxic, clean = ([places for places, y in zip(rows, labels) if y == label] for label in (1, 0))
    counts = Counts(np.arange(DIMENSIONS), _count(toxic), _count(clean), len(toxic), len(clean))
    telling = counts.telling()
    paired = np.union1d(telling, counts.frequent())
    return _descend([_rows(paired, places) for places in rows], labels, telling, paired, seed)


def _descend(rows: list[np.ndarray], labels: np.ndarray, telling: np.ndarray, paired: np.ndarray, seed: int = 1) -> Model:
    """Stochastic gradient descent with per-weight rates (AdaGrad) on logistic loss.

    ``rows`` hold where in ``paired`` a text's places are; those in ``telling`` get weights.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    factors = rng.normal(0, 0.01, (len(paired), FACTORS)).astype(np.float32)
    model = Model(float(np.log(share / (1 - share))), paired, np.zeros(len(paired), np.float32), factors)
    weighted = np.isin(paired, telling)
    past_w, past_v = np.ones_like(model.weights), np.ones_like(factors)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            own = rows[i]
            error = model.score_rows(own) - labels[i]
            model.bias -= 0.01 * error
            if abs(error) < 0.01 or not len(own):
                continue
            vectors = model.factors[own]
            step_w = (error + DECAY * model.weights[own]) * weighted[own]
            step_v = error * (vectors.sum(axis=0) - vectors) + DECAY * vectors
            past_w[own] += step_w**2
            past_v[own] += step_v**2
            model.weights[own] -= RATE * step_w / np.sqrt(past_w[own])
            model.factors[own] -= 0.1 * RATE * step_v / np.sqrt(past_v[own])
    return model


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (place, toxic, clean) from rows (toxic, places)."""
    toxic, clean = np.zeros((2, DIMENSIONS), np.int64)
    for batch in batches:
        labels = batch.column(0).to_numpy()
        rows = [np.frombuffer(places, np.int32) for places in batch.column(1).to_pylist()]
        toxic += _count([places for places, y in zip(rows, labels) if y == 1])
        clean += _count([places for places, y in zip(rows, labels) if y == 0])
    places = np.flatnonzero(toxic + clean)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (places, toxic[places], clean[places])], ["place", "toxic", "clean"])


def train(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model to the texts of ``labels`` (doc_id, toxic); rows with nulls in either are left out."""
    spark = docs.sparkSession
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            places = [features(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.binary())], ["toxic", "places"])

    # The chosen rows are bounded, so they can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    path = scratch_path(spark, "toxicity-features")
    texts.mapInArrow(run, "toxic int, places binary").limit(bound).write.parquet(path)
    rows = spark.read.parquet(path)
    found = rows.mapInArrow(_counted, "place bigint, toxic bigint, clean bigint").groupBy("place").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    found = found.where(F.col("toxic") + F.col("clean") >= MIN_DOCUMENTS).orderBy("place").toArrow()
    n_toxic, n_clean = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    counts = Counts(*(column.to_numpy() for column in found.columns), n_toxic, n_clean)
    telling = counts.telling()
    paired = np.union1d(telling, counts.frequent())

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = (np.frombuffer(places, np.int32) for places in batch.column(1).to_pylist())
            kept = pa.array([_rows(paired, places).tobytes() for places in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), kept], ["toxic", "places"])

    used = rows.orderBy("places", "toxic").mapInArrow(select, rows.schema).toArrow()
    return _descend([np.frombuffer(p.as_buffer(), np.int32) for p in used["places"]], used["toxic"].to_numpy(), telling, paired)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the toxicity ``score`` of each whole text; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_slices(batches):
            scores = [model.score_text(text) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def is_held_out() -> Column:
    """A third of all documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of held-out ones."""
    docs = read_table(spark, folder, "documents")
    model = train(docs, read_table(spark, folder, "labels").where(~is_held_out()))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
