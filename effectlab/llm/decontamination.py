"""Find benchmark items inside documents by size-partitioned MinHash, confirmed by exact containment.

An item may be far shorter than the document that holds it, so the two are never similar as wholes. What
counts is containment: which share of the item's word shingles the document has. For each item the
least ``SKETCH`` of its shingle hashes are kept (its MinHash sketch). A document that holds most of
an item holds some of them, whatever else it holds. Items are partitioned by size: the more shingles an item
has, the smaller its least hashes, and only document hashes below a partition's largest kept one are looked up
there. Documents that meet a sketch are then compared exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.storage import stored
from effectlab.llm.words import NOT_ALPHANUMERIC, WordHasher, distinct, shingles

#: With 16 kept hashes, an item of which four fifths are present is missed with a chance of 0.2 ** 16.
SKETCH = 16
#: Signs outside ASCII, such as curly quotes and dashes: they part words like those in ASCII.
SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
#: Tasks first look hashes up in tables of this many flags, whatever the number of items.
FLAGS = 1 << 22


def _words(texts: pa.Array, hasher: WordHasher):
    words, _, rows, _ = hasher(pc.replace_substring_regex(pc.utf8_lower(texts), SIGNS, " "))
    return words, rows


def _items(batches, size: int):
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for batch in batches:
        words, rows = _words(batch["text"], hasher)
        sets, starts = distinct(*shingles(words, rows, size))
        yield pa.RecordBatch.from_arrays([
            batch["item_id"], pa.array(np.minimum(np.diff(rows), size).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(sets.view(np.int64)))], ["item_id", "run", "shingles"])


def _meetings(batches, runs: list[int], limits: dict[int, int], sketched, whole):
    """For documents that hold a hash of a sketch: those hashes, and all that items have. ``runs``: the lengths of the items' shingles."""
    hasher = WordHasher(NOT_ALPHANUMERIC)
    for all_rows in batches:
        for at in range(0, all_rows.num_rows, 512):
            batch = all_rows.slice(at, 512)
            words, word_rows = _words(batch["text"], hasher)
            hits, found = [], []
            for run in runs:
                sets, rows = distinct(*shingles(words, word_rows, run))
                place = (sets & np.uint64(FLAGS - 1)).astype(np.int64)
                known = np.flatnonzero(whole.value[place])
                in_sketch, classes = np.zeros(len(known), bool), sketched.value[place[known]]
                for number, limit in limits.items():
                    in_sketch |= (classes >> np.uint64(number) & np.uint64(1)).astype(bool) & (sets[known] <= np.uint64(limit))
                owner = np.searchsorted(rows, known, "right") - 1
                found.append((owner, sets[known]))
                hits.append((owner[in_sketch], sets[known[in_sketch]]))
            lists = [_by_row(parts, batch.num_rows) for parts in (hits, found)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "hits", "found"]).filter(pc.greater(pc.list_value_length(lists[0]), 0))


def _by_row(parts: list[tuple[np.ndarray, np.ndarray]], n: int) -> pa.ListArray:
    """A list for each of ``n`` rows, from the rows and values of several parts."""
    owner, values = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values[order].view(np.int64)))


def leaked_items(documents: DataFrame, items: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Which ``items (item_id, text)`` stand in which ``documents (doc_id, text)``.

    Words are runs of letters and digits in lower case; an item's set holds its distinct runs of ``words`` words, or
    its whole sequence when it is shorter. An item of a single word is only found in a text that is nothing else: elsewhere a word gives
    nothing away. A row is returned for each doc_id and item_id where the document has at least ``share`` of the item's set:
    ``doc_id, item_id, n_shingles`` (of the item), ``n_found, containment``. Null and empty texts hold nothing and are found
    nowhere. Repeated rows count once; of rows that share an id the fullest match counts; null ids are kept.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text").mapInArrow(partial(_items, size=words), f"item_id {kind}, run int, shingles array<long>")
    items = stored(items.filter("size(shingles) > 0").distinct().withColumns({
        "item": F.xxhash64("item_id", "shingles"),
        # hashes are unsigned and in ascending order, so the least come first
        "sketch": F.slice("shingles", 1, SKETCH), "part": F.floor(F.log2(F.size("shingles"))).cast("int")}), "items")

    # at most FLAGS rows of flags and a row for each size class come to the driver
    at = lambda c: F.expr(f"{c} & {FLAGS - 1}")
    limits = {r["part"]: r["limit"] + (1 << 63) for r in items.select("part", F.explode("sketch").alias("h")).groupBy("part").agg(
        F.max(F.expr("h ^ (-9223372036854775807L - 1)")).alias("limit")).collect()}
    sketched, whole = np.zeros(FLAGS, np.uint64), np.zeros(FLAGS, bool)
    flags = items.select("part", F.explode("sketch").alias("h")).groupBy(at("h").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, part)")).alias("parts")).toArrow()
    sketched[flags["at"].to_numpy()] = flags["parts"].to_numpy()
    flags = items.select(F.explode("shingles").alias("h")).select(at("h").alias("at")).distinct().toArrow()
    whole[flags["at"].to_numpy()] = True
    runs = sorted({words, *(r["run"] for r in items.select("run").distinct().collect() if r["run"] > 1)})
    share_with_tasks = documents.sparkSession.sparkContext.broadcast

    kind = documents.schema["doc_id"].dataType.simpleString()
    meetings = documents.select("doc_id", "text").mapInArrow(
        partial(_meetings, runs=runs, limits=limits, sketched=share_with_tasks(sketched), whole=share_with_tasks(whole)),
        f"doc_id {kind}, hits array<long>, found array<long>")
    sketches = items.select("item", F.explode("sketch").alias("hit"))
    pairs = meetings.select("doc_id", "found", F.explode("hits").alias("hit")).join(sketches, "hit")
    pairs = pairs.select("doc_id", "found", "item").distinct().join(items.select("item", "item_id", "shingles"), "item")
    pairs = pairs.select("doc_id", "item_id", F.size("shingles").alias("n_shingles"),
                         F.size(F.array_intersect("found", "shingles")).alias("n_found"))
    best = pairs.withColumn("containment", F.col("n_found") / F.col("n_shingles")).filter(F.col("containment") >= share)
    return best.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "n_shingles", "n_found")).alias("b")).select(
        "doc_id", "item_id", "b.n_shingles", "b.n_found", "b.containment")
