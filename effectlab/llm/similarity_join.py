"""Which texts have nearly the same word shingles: an exact Jaccard join by universe partition.

Two sets that are similar enough differ in few shingles. The space of shingle hashes is cut into more
segments than that number, so two similar sets agree in at least one whole segment (the pigeonhole
principle). Every set is listed under the contents of its segments, sets that meet under a listing are
candidates, and candidates are compared exactly.

* The number of segments depends on a set's size: sizes fall into bands, and a set is listed in its own
  band and, where a smaller partner may lie there, in the next lower one.
* Some segments may be wide and count double: they are also listed with each one of their shingles
  left out (the one-deletion neighbourhood), so that they match when they differ by one shingle. How many
  of each kind a band gets is decided by an estimate of listings and accidental matches.
* A band has a few segments to spare. A set leaves out as many of its most common listings; because all
  sets agree on what is common, two similar sets still meet (as in prefix filters). Lines that many
  texts share therefore do not lead to comparisons of all those texts.
"""

from __future__ import annotations

from functools import cache, partial
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.components import connected_components
from effectlab.llm.storage import stored
from effectlab.llm.words import WordHasher, distinct, mix, shingles

BAND_GROWTH = 1.5
#: A wide segment covers as much of the universe as so many narrow ones.
WIDTH = 3
#: For the estimate: the share of shingles that unrelated texts have in common, and what one needless
#: comparison costs in listings.
COMMON_SHARE, COMPARISON_COST = 0.5, 20
#: For every so many differences a band has a segment to spare, so that a set can leave out a common listing.
SPARE = 4
#: How often sets are compared with one of those they meet, before all that are still apart are compared.
TURNS = 1


@cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least set size, number of narrow and number of wide segments of each band."""
    edges, narrow, wide = [1], [], []
    while edges[-1] < 1 << 40:
        low, high = edges[-1], max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH))
        differ = (high - 1) * (100 - percent) // percent
        units = differ + 1 + (1 + differ // SPARE if differ else 0)
        best = min(_allocations(units, (low + high - 1) / 2))
        edges.append(high)
        narrow.append(best[1])
        wide.append(best[2])
    return np.array(edges), np.array(narrow), np.array(wide)


def _allocations(units: int, size: float):
    """Estimated cost, narrow and wide segments of the ways to reach ``units`` (a wide one counts double)."""
    for wide in range(min(units // 2, 8) + 1):
        narrow = units - 2 * wide
        each = size / (narrow + WIDTH * wide)
        same = lambda shingle_count: exp(-(1 - COMMON_SHARE) * shingle_count)
        cost = narrow * (1 + COMPARISON_COST * same(each))
        cost += wide * (1 + WIDTH * each) * (1 + COMPARISON_COST * same(WIDTH * each))
        yield cost, narrow, wide


def listings(sets: np.ndarray, rows: np.ndarray, band: np.ndarray, differ: np.ndarray, percent: int):
    """The listings of every set in the given band.

    ``sets`` holds the sets one after the other, each in ascending order. ``differ`` is the largest difference
    from any partner in that band. Returns each listing's set number, key and whether it is from a
    wide segment, and each set's number of listings it may leave out.
    """
    _, narrow, wide = bands(percent)
    narrow, wide, sizes = narrow[band], wide[band], np.diff(rows)
    number = narrow + wide
    first = np.concatenate([[0], np.cumsum(number)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = ((sets >> np.uint64(32)) * (narrow + WIDTH * wide).astype(np.uint64)[owner] >> np.uint64(32)).astype(np.int64)
    beyond = place - narrow[owner]
    segment = first[owner] + np.where(beyond < 0, place, narrow[owner] + beyond // WIDTH)
    counts = np.bincount(segment, minlength=first[-1])
    ends = np.cumsum(counts)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets, dtype=np.uint64)])
    sums = total[ends] - total[ends - counts]

    of = np.repeat(np.arange(len(sizes)), number)
    within = np.arange(first[-1]) - first[of]
    is_wide = within >= narrow[of]
    salt = mix((band[of] * (1 << 32) + within + 1).astype(np.uint64))
    weak = np.where(is_wide, 2 * (counts <= 1), counts == 0)
    spare = narrow + 2 * wide - differ - 1 - np.bincount(of, weak, len(sizes)).astype(np.int64)
    all_of_it = spare < 0  # too many empty segments: these sets are listed under the empty ones, too
    keep = (counts > 0) | all_of_it[of]
    left = is_wide[segment] & ((counts[segment] > 1) | all_of_it[owner])
    keys = mix(np.concatenate([(sums + salt)[keep], (sums[segment] - sets + salt[segment])[left]]))
    wides = np.concatenate([is_wide[keep], np.ones(int(left.sum()), bool)])
    return np.concatenate([of[keep], owner[left]]), keys, wides, np.maximum(spare, 0)


def _shingle_sets(texts: pa.Array, size: int, hasher: WordHasher):
    words, _, rows, _ = hasher(texts)
    return distinct(*shingles(words, rows, size))


def _set_ids(sets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets), dtype=np.uint64)])
    return mix(total[rows[1:]] - total[rows[:-1]] + np.diff(rows).astype(np.uint64))


def _parts(batch: pa.RecordBatch, rows: int = 512):
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _describe(batches, size: int, percent: int):
    """For each document its set's id and size, and the listings of sets that this task meets first."""
    hasher, seen = WordHasher(), set()
    edges = bands(percent)[0]
    for whole in batches:
        for batch in _parts(whole):
            sets, rows = _shingle_sets(batch["text"], size, hasher)
            sizes, ids = np.diff(rows), _set_ids(sets, rows)
            new = np.zeros(len(ids), bool)
            for i, (set_id, n) in enumerate(zip(ids.tolist(), sizes.tolist(), strict=True)):
                if n and set_id not in seen:
                    seen.add(set_id)
                    new[i] = True
            band = np.searchsorted(edges, sizes, "right") - 1
            low = edges[np.maximum(band, 0)]
            below = new & (band > 0) & (100 * (low - 1) >= percent * sizes)
            owners, keys, kinds = [], [], []
            for lower, pick in ((0, new), (1, below)):
                at = np.flatnonzero(pick)
                if not len(at):
                    continue
                differ = (sizes[at] + low[at] - 1) * (100 - percent) // (100 + percent) if lower else sizes[at] * (100 - percent) // percent
                inside = np.repeat(pick, sizes)
                own_rows = np.concatenate([[0], np.cumsum(sizes[at])])
                of, key, wide, spare = listings(sets[inside], own_rows, band[at] - lower, differ, percent)
                owners.append(at[of])
                keys.append(key)
                kinds.append(spare[of] * 4 + 2 * lower + wide)
            owner = np.concatenate(owners) if owners else np.empty(0, np.int64)
            order = np.argsort(owner, kind="stable")
            offsets = pa.array(np.searchsorted(owner[order], np.arange(len(ids) + 1)).astype(np.int32))
            flat = lambda parts, kind: pa.array(np.concatenate(parts)[order].astype(kind) if parts else np.empty(0, kind))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_id"], pa.array(sizes.astype(np.int64)), pa.array(ids.view(np.int64)),
                pa.ListArray.from_arrays(offsets, flat([k.view(np.int64) for k in keys], np.int64)),
                pa.ListArray.from_arrays(offsets, flat(kinds, np.int32)),
            ], ["doc_id", "text_id", "n_shingles", "set_id", "keys", "kinds"])


def _sets(batches, size: int):
    hasher = WordHasher()
    for whole in batches:
        for batch in _parts(whole):
            sets, rows = _shingle_sets(batch["text"], size, hasher)
            yield pa.RecordBatch.from_arrays([
                pa.array(_set_ids(sets, rows).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(sets.view(np.int64))),
            ], ["set_id", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs (a, b)`` whose shingle sets are similar enough."""
    one, other = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(one, "a").join(other, "b")
    both = both.select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"),
                       F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    return both.filter(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose texts share nearly all their word shingles.

    Words are what lies between ASCII white space, A-Z counting as a-z; a text's set holds its distinct
    runs of ``words`` words, or its whole sequence when it is shorter. Two documents are linked when the sets'
    intersection is at least ``percent`` per cent of their union, and documents reachable over links form a group.

    Returns a row for each row of ``documents (doc_id, text)``: ``doc_id``, ``text_id`` (a hash of the text),
    ``n_shingles`` and ``component_id``, the least doc_id of the group. Null, empty and blank texts have
    no shingles and are linked with nothing. Rows that repeat a doc_id are documents of their own. A null
    doc_id is kept; a group that has no other id gets a null component_id. Other columns are ignored. Sets are
    told apart by 64-bit hashes.
    """
    grouped = _grouped(documents, words, percent)
    least = grouped.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root", "left").select(
        "doc_id", "text_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group that ``near_copies`` finds, the one with the least doc_id, and all blank texts."""
    blank = ~F.coalesce(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    grouped = _grouped(documents, words, percent).filter("n_shingles > 0")
    one = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("one"))
    one = one.select(F.col("one.doc_id").alias("_id"), F.col("one.text_id").alias("_hash"))
    kept = documents.filter(~blank).withColumn("_text_id", F.xxhash64("text")).join(one, F.expr("doc_id <=> _id and _text_id = _hash"), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_id"]).drop("_text_id").unionByName(documents.filter(blank))


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``root``, which the rows of a group have in common, beside each row's ids and number of shingles."""
    documents = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = stored(
        documents.withColumn("text_id", F.xxhash64("text")).mapInArrow(
            partial(_describe, size=words, percent=percent),
            f"doc_id {id_type}, text_id long, n_shingles long, set_id long, keys array<long>, kinds array<int>"),
        "shingles")

    listed = described.select("set_id", F.explode(F.arrays_zip("keys", "kinds")).alias("l")).select(
        F.col("l.keys").alias("key"), "set_id", F.col("l.kinds").alias("kind"))
    meeting = Window.partitionBy("key")
    shared = listed.withColumns({"n": F.count("*").over(meeting), "least": F.min("set_id").over(meeting),
                                 "most": F.max("set_id").over(meeting)}).filter("least < most")
    shared = shared.select("key", "set_id", "kind", "n").distinct()
    common = Window.partitionBy("set_id", "kind").orderBy(F.desc("n"), "key")
    usual = F.sum("n").over(Window.partitionBy("set_id", "kind"))
    shared = stored(shared.withColumns({"rank": F.row_number().over(common), "usual": usual})
                    .filter("kind % 2 = 1 or rank > kind div 4").select("key", "set_id", "usual"), "listings")

    # one text of each set that meets another
    texts = described.join(shared.select("set_id").distinct(), "set_id").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id")).alias("one")).select(
        F.col("one.doc_id").alias("of"), F.col("one.text_id").alias("hash"))
    sets = stored(documents.join(texts, F.expr("doc_id <=> of and xxhash64(text) = hash"), "left_semi")
                  .select("text").mapInArrow(partial(_sets, size=words), "set_id long, shingles array<long>")
                  .dropDuplicates(["set_id"]), "sets")

    links = _links(shared, sets, percent)
    roots = connected_components(links)
    return described.select("doc_id", "text_id", "n_shingles", "set_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def _links(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets, found without comparing everything within a group.

    In each of a few turns, one set stands for each listing, and every other set is compared with the one that stands for
    most of its listings. The most usual set stands for a listing, the one that meets most others: of a group of edited copies that is
    the least edited one, to which most are similar. Later turns first choose among half of the sets, then a quarter. Sets
    that are then known to be connected need no comparison. All others that meet are compared in the end.
    """
    links, rooted = None, shared.withColumn("root", F.col("set_id"))
    meeting = Window.partitionBy("key")
    for turn in range(TURNS):
        stands = F.min(F.struct(F.pmod(F.xxhash64("set_id", F.lit(turn)), F.lit(1 << turn)).alias("later"), (-F.col("usual")).alias("order"), "set_id", "root")).over(meeting)
        votes = rooted.withColumn("hub", stands).filter("root <> hub.root").groupBy("set_id", "hub.set_id").count().toDF("a", "b", "n")
        best = votes.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b")
        if links is None:
            best = hubs = stored(best, "hubs")
        found = _similar(best, sets, percent)
        links = stored(found if links is None else links.union(found), "links")
        roots = connected_components(links)
        rooted = rooted.drop("root").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        rooted = stored(rooted.withColumns({"x": F.min("root").over(meeting), "y": F.max("root").over(meeting)})
                        .filter("x < y").select("key", "set_id", "usual", "root"), "open")
    # what is still apart: sets with one hub are told apart by their edits, all others are compared as they meet; sets whose
    # hubs hang together all get the one that most of them have
    families = connected_components(hubs)
    most = hubs.groupBy("b").count().join(families.withColumnRenamed("node", "b"), "b", "left").groupBy(F.coalesce("root", "b").alias("root"))
    most = most.agg(F.max(F.struct("count", "b")).alias("most")).select("root", F.col("most.b").alias("hub"))
    families = families.union(families.select("root", "root")).distinct().join(most, "root").select(F.col("node").alias("set_id"), "hub")
    rooted = rooted.join(families, "set_id", "left").withColumn("hub", F.coalesce("hub", "set_id"))
    rooted = stored(rooted.select("key", "set_id", "root", "hub"), "open")
    mixed = rooted.withColumns({"x": F.min("hub").over(meeting), "y": F.max("hub").over(meeting)}).filter("x < y")
    one, other = (mixed.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "root", "hub"))) for side in "ab")
    rest = one.join(other, "key").filter("root_a < root_b and hub_a <> hub_b").select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b"))
    rest = rest.union(_sharing_edits(rooted.select("set_id", "root", "hub").distinct(), sets, percent)).distinct()
    return links.union(_similar(rest, sets, percent))


def _sharing_edits(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets with the same hub that may be similar although they aren't connected.

    A set's edits are the shingles that only it or only its hub has. Sets x and y differ by |X| + |Y| - 2 |X and Y| shingles,
    where X and Y are their edits. Were both similar to the hub, they would be connected; so one is far from it and has
    many edits (sets near a hub are paired with it here). To be similar nevertheless the two must have more than a certain number of edits in common. It is then enough to
    look at each set's rarest edits, all but that number (a prefix filter).
    """
    whole, part = 100 + percent, 100 - percent  # similar sets differ by at most part / whole of their sizes' sum
    both = nodes.join(sets, "set_id").join(sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("of_hub")), "hub")
    edits = F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
    both = both.select("hub", "set_id", "root", F.size("shingles").cast("long").alias("size"), F.size("of_hub").cast("long").alias("hub_size"), edits.alias("edits"))
    both = both.withColumn("n", F.size("edits").cast("long")).withColumn("far", F.expr(f"{whole} * n > {part} * (size + hub_size)"))
    # all but the least number of common edits, which is above half of a bound; in whole numbers, so that a bound that is just reached isn't enough
    rarest = lambda bound: F.expr(f"n + 1 - greatest(1, ({bound}) div {2 * whole} + 1)")
    both = both.withColumns({"to_near": rarest(f"{whole} * n - {part} * (size + hub_size)"), "to_far": rarest(f"{whole} * n + {part} * (hub_size - size)")})
    each = both.select("hub", "set_id", "root", "far", "to_near", "to_far", F.explode("edits").alias("edit"))
    each = each.withColumn("often", F.count("*").over(Window.partitionBy("hub", "edit")))
    each = each.withColumn("rank", F.row_number().over(Window.partitionBy("set_id").orderBy("often", "edit"))).filter("often > 1")
    each = stored(each.drop("often"), "edits")
    one, other = (each.select("hub", "edit", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "root", "far", "rank", "to_near", "to_far"))) for side in "ab")
    near = one.filter("far_a and rank_a <= to_near_a").join(other.filter("not far_b and rank_b <= to_far_b"), ["hub", "edit"])
    far = one.filter("far_a and rank_a <= to_far_a").join(other.filter("far_b and rank_b <= to_far_b"), ["hub", "edit"]).filter("set_id_a < set_id_b")
    pairs = near.union(far).filter("root_a <> root_b").select("set_id_a", "set_id_b").distinct()
    return pairs.union(both.filter("not far and set_id <> hub").select("set_id", "hub"))
