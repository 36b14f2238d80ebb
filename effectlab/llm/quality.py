"""Grade texts by ordinal regression, and select those that are probably good enough.

Ratings are ordered grades 0, 1, 2, ... A text has one score, the sum of weights of the features that it has, and ordered
thresholds cut the scores into grades (the cumulative-link model): P(grade >= k) = sigmoid(score - threshold k). All grades share
the weights. The features are hashed: the different words, the different runs of signs, and how large some shares are, like that of
capitals or of repeated words.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.words import NOT_ALPHANUMERIC, WordHasher, distinct, mix

BITS = 20
_SPACE = np.array([b <= 32 for b in range(256)])
_NOT_SIGN = _SPACE | ~NOT_ALPHANUMERIC
#: Shares are told apart in so many steps; the last features are for them.
STEPS = 16


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # of grade 1, 2, ...


def _counts(mask: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[edges])


def _features(texts: pa.Array, words: WordHasher, signs: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and where each text begins (n + 1 entries)."""
    word, _, word_rows, _ = words(pc.utf8_lower(texts))
    sign, at, sign_rows, data = signs(texts)
    word_sets, rows = distinct(word, word_rows)
    sign_sets, more = distinct(sign, sign_rows)
    edges = np.concatenate([[0], np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False))]).astype(np.int64)
    n, size = np.maximum(np.diff(word_rows), 1), np.maximum(np.diff(edges), 1)
    capitals, letters = _counts((data >= 65) & (data <= 90), edges), _counts((data & 0xDF >= 65) & (data & 0xDF <= 90), edges)
    shares = [capitals / np.maximum(letters, 1), np.diff(rows) / n, np.minimum(np.diff(sign_rows) / n, 1), _counts(_SPACE[data], edges) / size,
              np.minimum(np.log2(n) / STEPS, 1)]
    steps = [np.minimum(s * STEPS, STEPS - 1).astype(np.uint64) + np.uint64(i * STEPS) for i, s in enumerate(shares)]
    keep = np.uint64((1 << BITS) - len(shares) * STEPS)
    number = np.diff(rows) + np.diff(more) + len(shares)
    out_rows = np.concatenate([[0], np.cumsum(number)])
    out = np.empty(out_rows[-1], np.int64)
    within = lambda starts: np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    out[np.repeat(out_rows[:-1], np.diff(rows)) + within(rows)] = word_sets % keep
    out[np.repeat(out_rows[:-1] + np.diff(rows), np.diff(more)) + within(more)] = mix(sign_sets + np.uint64(1)) % keep
    for i, step in enumerate(steps):
        out[out_rows[1:] - 1 - i] = step + keep
    return out, out_rows


def _batches(batches):
    words, signs = WordHasher(NOT_ALPHANUMERIC), WordHasher(_NOT_SIGN)
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            yield batch, *_features(batch["text"], words, signs)


def _vectors(batches):
    for batch, features, rows in _batches(batches):
        yield pa.RecordBatch.from_arrays([batch["place"], batch["grade"], pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(features.astype(np.int32)))],
                                         ["place", "grade", "features"])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _learn(grades: np.ndarray, features: np.ndarray, rows: np.ndarray, rounds: int, rate: float, l1: float) -> Model:
    """``features`` holds all texts' features in a row; text i has those from ``rows[i]`` to ``rows[i + 1]``."""
    top = int(grades.max())
    reached = np.array([np.mean(grades >= k) for k in range(1, top + 1)])
    thresholds = -np.log(np.clip(reached, 1e-3, 1 - 1e-3) / (1 - np.clip(reached, 1e-3, 1 - 1e-3)))
    z, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    weights = lambda at: np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) * rate / (1 + np.sqrt(squares[at])))
    for turn in range(rounds):
        for i in np.random.default_rng(turn).permutation(len(grades)):
            grade, at = int(grades[i]), features[rows[i]:rows[i + 1]]
            w = weights(at)
            tail = np.concatenate([[1.0], _sigmoid(w.sum() - thresholds), [0.0]])  # P(grade >= k)
            # of -log(P(>= grade) - P(> grade)): each side's slope is p (1 - p) over the difference
            p = max(tail[grade] - tail[grade + 1], 1e-9)
            slope = tail * (1 - tail) / p
            g = slope[grade + 1] - slope[grade]
            more = squares[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
            if 0 < grade:
                thresholds[grade - 1] -= 0.01 * slope[grade]
            if grade < top:
                thresholds[grade] += 0.01 * slope[grade + 1]
            thresholds = np.maximum.accumulate(thresholds)
    return Model(weights(np.arange(1 << BITS)).astype(np.float32), thresholds)


def train(documents: DataFrame, ratings: DataFrame, most: int = 20_000, rounds: int = 8, rate: float = 1.0, l1: float = 6.0) -> Model | None:
    """Learn from ``ratings (doc_id, grade)`` of ``documents (doc_id, text)``; None if no grade above 0 is left.

    ``most`` bounds how many rated ids are used: those with the least hash. Ratings with a null take no part; of several for one id
    the lowest counts, and of several documents the one whose text has the least hash.
    """
    rated = ratings.dropna(subset=["doc_id", "grade"]).groupBy(F.col("doc_id").alias("rated")).agg(F.min("grade").cast("int").alias("grade"))
    sample = rated.orderBy(F.xxhash64("rated"), "rated").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("rated"))
    rows = rows.groupBy("rated", "grade").agg(F.min_by("text", F.when(F.col("text").isNotNull(), F.xxhash64("text"))).alias("text"))
    rows = rows.select(F.xxhash64("rated").alias("place"), "grade", "text").mapInArrow(_vectors, "place long, grade int, features array<int>").toArrow()
    rows = rows.sort_by("place").combine_chunks()
    grades, vectors = rows["grade"].to_numpy(), rows["features"].combine_chunks()
    if not (grades > 0).any():
        return None
    return _learn(grades, vectors.values.to_numpy(), vectors.offsets.to_numpy(), rounds, rate, l1)


def _predict(batches, model):
    weights, thresholds = model.value
    for batch, features, rows in _batches(batches):
        score = np.add.reduceat(weights[features].astype(float), rows[:-1])
        tails = _sigmoid(score[:, None] - thresholds)
        others = [n for n in batch.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in others), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], [*others, "expected_grade", "p_top"])


def grade(documents: DataFrame, model: Model | None, least: float = 0.6) -> DataFrame:
    """Grade each row of ``documents (doc_id, text)``: ``doc_id, expected_grade, p_top`` and ``keep``.

    ``p_top`` is the probability of the highest grade; a document is kept if that is at least ``least``. A null text counts as empty.
    Without a model all is kept and the numbers are null. Repeated rows and null ids are kept, other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    if model is None:
        return documents.select("doc_id", F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("p_top"), F.lit(True).alias("keep"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    graded = documents.mapInArrow(partial(_predict, model=documents.sparkSession.sparkContext.broadcast(model)), f"doc_id {kind}, expected_grade double, p_top double")
    return graded.withColumn("keep", F.col("p_top") >= least)


def keep_good(documents: DataFrame, model: Model | None, least: float = 0.6) -> DataFrame:
    """The rows of ``documents`` that ``grade`` keeps, with all their columns."""
    if model is None:
        return documents
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(partial(_keep, model=documents.sparkSession.sparkContext.broadcast(model), least=least), kinds)


def _keep(batches, model, least: float):
    weights, thresholds = model.value
    for batch, features, rows in _batches(batches):
        score = np.add.reduceat(weights[features].astype(float), rows[:-1])
        yield batch.filter(pa.array(_sigmoid(score - thresholds[-1]) >= least))


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from ``labels (doc_id, quality, toxic)``: 0 is poor text, 1 readable but toxic, 2 readable and clean."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))
