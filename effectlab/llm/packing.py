"""Pack tokenized documents into as few training sequences of one length as possible.

How pieces are combined depends only on how many pieces there are of each length, and there are no more lengths
than a sequence has places. So the plan is made from that short table, whatever the size of the corpus:

1. Exact fill: for the longest piece left, look for one, two or three lengths that add up to exactly the gap
   it leaves, in an index of sums. The combination is used as often as all its lengths are available.
2. Best fit: where no combination fills the gap exactly, it takes the longest piece that fits, again and again.

The pieces then take their places in parallel: the n-th piece of a length goes where the plan puts the n-th.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import stored
from effectlab.llm.tokens import encoder


class _Available:
    """Pieces left of each length, and an index of which lengths add up to a sum.

    Lengths only ever run out. An entry of the index is therefore looked up anew when one of its lengths has run
    out, and a sum that was once impossible stays so.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.pairs = np.full(len(counts), -1)  # the longer length of a pair with that sum; 0: none

    def times(self, lengths: list[int]) -> int:
        """How often a sequence of these pieces can be filled."""
        return min(int(self.left[n]) // lengths.count(n) for n in lengths)

    def pair(self, total: int) -> list[int] | None:
        a = self.pairs[total]
        if a < 0 or (a and not self.times([int(a), int(total - a)])):
            a = np.arange((total + 1) // 2, total)
            a = a[(self.left[a] > 0) & (self.left[total - a] > 0) & ((2 * a != total) | (self.left[a] > 1))]
            a = self.pairs[total] = a[-1] if len(a) else 0
        return [int(a), int(total - a)] if a else None

    def fill(self, longest: int, gap: int) -> list[int] | None:
        """One, two or three lengths that add up to the gap beside a piece of length ``longest``."""
        if self.times([longest, gap]):
            return [gap]
        if (pair := self.pair(gap)) and self.times([longest, *pair]):
            return pair
        third = np.flatnonzero(self.left[1:max(1, gap - 1)])[::-1] + 1
        for n in third[self.pairs[gap - third] != 0].tolist():
            if (pair := self.pair(gap - n)) and self.times([longest, n, *pair]):
                return [n, *pair]
        return None


def plan(counts: np.ndarray) -> np.ndarray:
    """Places for all pieces. ``counts[n]`` pieces have length ``n``; the last length fills a sequence.

    Returns rows of: length, number of the first piece of that length that this row places, how many of them lie side
    by side in a sequence, first sequence, offset there. They are in order of the first two.
    """
    size, have = len(counts) - 1, _Available(counts)
    placed, rows, sequence = np.zeros(size + 1, np.int64), [], 0

    def use(lengths: dict[int, int]) -> None:
        nonlocal sequence
        times = min(int(have.left[n]) // k for n, k in lengths.items())
        offset = 0
        for n, k in lengths.items():
            rows.append((n, placed[n], k, sequence, offset))
            placed[n] += times * k
            have.left[n] -= times * k
            offset += n * k
        sequence += times

    for longest in range(size, 0, -1):
        while have.left[longest]:
            gap = size - longest
            if not gap or (more := have.fill(longest, gap)) is not None:
                lengths = [longest, *(more if gap else [])]
                use({n: lengths.count(n) for n in lengths})
                continue
            lengths, n = {longest: 1}, longest
            while gap and len(fits := np.flatnonzero(have.left[:min(n, gap) + 1])):
                n = int(fits[-1])
                if k := min(gap // n, int(have.left[n]) - lengths.get(n, 0)):
                    lengths[n] = lengths.get(n, 0) + k
                    gap -= n * k
                n -= 1
            use(lengths)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _pieces(batches, tokenizer, size: int, with_ids: bool):
    encode, task = encoder(tokenizer.value), TaskContext.get().partitionId()
    nth = np.zeros(size + 1, np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            ids, rows = encode(batch["text"])
            lengths = np.diff(rows)
            number = -(-lengths // size)
            of = np.repeat(np.arange(len(lengths)), number)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * size
            length = np.minimum(lengths[of] - start, size)
            first = rows[of] + start
            ends = (first + length).tolist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), ends, strict=True)]
            order = np.argsort(length, kind="stable")  # number the pieces of each length
            groups, begin, many = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.repeat(begin - nth[groups], many)
            nth[groups] += many
            columns = [batch["doc_id"].take(pa.array(of)), piece.astype(np.int32), start, length, np.array(sums, np.int64), np.full(len(of), task, np.int32), rank]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, rows[-1]).astype(np.int32)), pa.array(ids.astype(np.int32))))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names[:len(columns)])


def _place(batches, slots: np.ndarray, size: int):
    """Look up each piece's row of the plan by its length and number."""
    for batch in batches:
        length, nth = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "nth"))
        at = np.empty(len(length), np.int64)
        for n in np.unique(length).tolist():
            a, b = np.searchsorted(slots[:, 0], [n, n + 1])
            mine = length == n
            at[mine] = a + np.searchsorted(slots[a:b, 1], nth[mine], "right") - 1
        _, first, beside, sequence, offset = slots[at].T
        kept = [i for i, name in enumerate(batch.schema.names) if name not in ("nth", "task")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in kept), pa.array(sequence + (nth - first) // beside), pa.array(offset + (nth - first) % beside * length)],
            [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"])


def pack(documents: DataFrame, tokenizer_file: str, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """Cut ``documents (doc_id, text)`` into pieces of at most ``size`` tokens and place them in sequences.

    Every text is encoded whole, without special tokens, and followed by the id 0; a null text counts as
    empty, so each row gives at least one token. Only texts longer than ``size`` are cut. Returns
    for each piece: ``doc_id, piece`` (from 0), ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``ids`` if asked for, ``sequence_id`` and ``offset``
    (its place there; sequences have no gaps before their end). Rows that repeat a doc_id are packed like any
    others, a null doc_id stays null, and other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    ids = ", ids array<int>" if with_ids else ""
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, size=size, with_ids=with_ids), f"{kinds}, task int, nth long{ids}"), "pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = stored(by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length up to size
        counts[row["length"]] = row["n"]
    numbered = pieces.join(by_task.drop("n"), ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))
    numbered = numbered.select(*(c for c in pieces.columns if c != "task"))
    return numbered.mapInArrow(partial(_place, slots=plan(counts), size=size), f"{kinds}{ids}, sequence_id long, offset long")
