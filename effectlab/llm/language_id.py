"""Tell the language of texts: a sparse softmax regression on TF-IDF weights of character n-grams.

Runs of one to ``LONGEST`` characters are hashed into ``BUCKETS`` features; all that is no letter counts as a space. Document
frequencies are counted over all documents to learn from. The weights are learned one document at a time by
follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at exactly zero, from at most ``per_language``
documents of each language. A fifth of these is held back to find the temperature at which the scores are honest probabilities.
"""

from __future__ import annotations

from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.words import mix

BUCKETS, LONGEST = 1 << 16, 3
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
#: Relative frequencies are tiny; the learning rates suit weights around one.
SCALE = 50.0


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # a row for each feature, with its inverse document frequency in it
    bias: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _grams(texts: list[str | None]):
    """Characters and where each text begins, in slices of about a million characters."""
    at = 0
    while at < len(texts):
        slice_, total = [], 0
        while at < len(texts) and (not slice_ or total + len(texts[at] or "") < 1 << 20):
            slice_.append((texts[at] or "").lower())
            total += len(slice_[-1])
            at += 1
        chars = np.frombuffer("".join(f" {t} " for t in slice_).encode("utf-32-le", "replace"), np.uint32)
        letter = _letters()[chars]
        starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in slice_])])
        yield np.where(letter, chars, 32).astype(np.uint64), letter, starts


def _features(chars: np.ndarray, size: int) -> np.ndarray:
    """The feature of each run of ``size`` characters; runs over the two spaces between texts tell nothing and do no harm."""
    runs = sum(chars[i:len(chars) - size + 1 + i] * _FACTORS[i] for i in range(size))
    return (mix(runs + np.uint64(size)) >> np.uint64(48)).astype(np.int64)


def _document_counts(batches):
    """In how many of this task's documents each feature occurs."""
    total, documents = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for chars, _, starts in _grams(batch["text"].to_pylist()):
            for first in range(0, len(starts) - 1, 64):
                edges = starts[first:first + 65]
                there = np.zeros((len(edges) - 1, BUCKETS), bool)
                part = chars[edges[0]:edges[-1]]
                owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                for size in range(1, LONGEST + 1):
                    found = _features(part, size)
                    there[owner[:len(found)], found] = True
                total += there.sum(axis=0)
                documents += len(there)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(BUCKETS), -1)), pa.array(np.append(total, documents))], ["feature", "n"])


def _vectors(batches):
    """Each document's features with their relative frequencies."""
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            counts = np.zeros(BUCKETS, np.int32)
            for chars, _, _ in _grams([text]):
                for size in range(1, LONGEST + 1):
                    counts += np.bincount(_features(chars, size), minlength=BUCKETS).astype(np.int32)
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([language]), pa.array([at.astype(np.int32)], pa.list_(pa.int32())),
                pa.array([(counts[at] / counts.sum()).astype(np.float32)], pa.list_(pa.float32()))], ["lang", "features", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _learn(rows: list, idf: np.ndarray, rounds: int, rate: float, l1: float, l2: float) -> Model:
    languages = sorted({language for language, *_ in rows})
    order = np.random.default_rng(0).permutation(len(rows))
    held_back, learned = order[::5], np.setdiff1d(order, order[::5]) if len(rows) > 5 * len(languages) else order
    z, squares = np.zeros((BUCKETS + 1, len(languages))), np.zeros((BUCKETS + 1, len(languages)))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(squares[at])) / rate + l2))

    def row(i):
        language, at, shares = rows[i]
        return languages.index(language), np.append(at, BUCKETS), np.append(shares * idf[at] * SCALE, 1.0)

    for _ in range(rounds):
        for i in np.random.default_rng(1).permutation(learned):
            y, at, x = row(i)
            w = weights(at)
            error = _softmax(x @ w)
            error[y] -= 1
            g = x[:, None] * error
            more = squares[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    w = weights(np.arange(BUCKETS + 1))
    scores = [(y, x @ w[at]) for y, at, x in map(row, held_back)]
    loss = lambda t: -sum(np.log(max(_softmax(s / t)[y], 1e-12)) for y, s in scores)
    temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    return Model(languages, (w[:-1] * idf[:, None] * SCALE).astype(np.float32), w[-1], float(temperature))


def _sample(documents: DataFrame, per_language: int) -> DataFrame:
    """Different texts of each language, those with the least hashes; only the chosen texts are moved, not all."""
    hashed = documents.select("lang", "text", F.xxhash64("text").alias("_hash"))
    # the least of each of 64 parts of a language first, so that no task ranks a whole language
    part = F.pmod("_hash", F.lit(64))
    chosen = hashed.select("lang", "_hash").distinct()
    for by in (["lang", part], ["lang"]):
        chosen = chosen.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))).filter(F.col("_n") <= per_language)
    return hashed.join(F.broadcast(chosen.drop("_n")), ["lang", "_hash"], "left_semi").select("lang", "text").distinct()


def train(documents: DataFrame, per_language: int = 500, rounds: int = 3, rate: float = 0.5, l1: float = 0.05, l2: float = 0.01) -> Model | None:
    """Learn from ``documents (text, lang)``; rows without either take no part. None if no row is left.

    ``per_language`` bounds the sample for the weights; the different texts with the least hash are taken. Document
    frequencies cover all rows. At most a row for each feature and each sampled document comes to the driver.
    """
    documents = documents.select("text", F.col("lang").cast("string").alias("lang")).dropna()
    sample = _sample(documents, per_language).mapInArrow(_vectors, "lang string, features array<int>, shares array<float>").toArrow()
    if not sample.num_rows:
        return None
    counts = documents.select("text").mapInArrow(_document_counts, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(BUCKETS + 1)
    n[counts["feature"].to_numpy()] = counts["n"].to_numpy()  # the number of documents is at -1, the end
    idf = np.log((1 + n[-1]) / (1 + n[:-1])) + 1
    rows = sorted(zip(sample["lang"].to_pylist(), map(np.array, sample["features"].to_pylist()), map(np.array, sample["shares"].to_pylist()), strict=True),
                  key=lambda r: (r[0], len(r[1]), r[2].sum(), r[1].tolist()))
    return _learn(rows, idf, rounds, rate, l1, l2)


def _predict(batches, model):
    languages, weights, bias, temperature = model.value
    for batch in batches:
        names, scores = [], []
        for chars, letter, starts in _grams(batch["text"].to_pylist()):
            total, begin = np.zeros((len(starts) - 1, len(languages))), starts[:-1]
            for size in range(1, LONGEST + 1):
                total += np.add.reduceat(weights[_features(chars, size)], np.minimum(begin, len(chars) - size), axis=0)
            runs = LONGEST * np.diff(starts)[:, None]
            sure = _softmax((total / runs + bias) / temperature)
            any_letter = np.add.reduceat(letter, begin, dtype=np.int64) > 0
            names += [languages[i] if ok else "und" for i, ok in zip(sure.argmax(axis=1), any_letter, strict=True)]
            scores += np.where(any_letter, sure.max(axis=1), 0.0).tolist()
        others = [batch.column(i) for i, n in enumerate(batch.schema.names) if n != "text"]
        yield pa.RecordBatch.from_arrays([*others, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         [*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"])


def predict(documents: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, its probability.

    A null text and one without letters give ``und`` and 0, and so does everything if there is no model. All other columns and
    all rows are kept.
    """
    if model is None:
        return documents.drop("text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(partial(_predict, model=shared), f"{kinds}, lang_pred string, score double")


def held_out_languages(documents: DataFrame) -> DataFrame:
    """Predict the language of all ``documents (doc_id, text, lang)``, having learned from three quarters of them.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out; ``held_out`` marks them. A null doc_id isn't.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(documents.filter(~held_out))
    return predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
