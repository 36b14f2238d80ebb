"""A Merkle manifest of a table: one digest vouches for all rows, and every row has a short proof against it.

Rows are the leaves of binary hash trees, one for each group (a language, a source, a day). The groups' digests are the leaves of
one more tree, whose top is the root. A row's proof is the sequence of siblings on its way up. Whoever holds the root can check a single row
with its proof, without the other rows.

Proofs are made by pointer jumping. At first a node knows its own sibling. Joined with the node that is as far above it as its
segment reaches, it has a segment twice as long; after a few such self-joins the segments of a leaf lead to the top. Joins take one node to one
segment, and there are half as many nodes on each level as below it, so later joins are small.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectlab.llm.ordering import numbered
from effectlab.llm.storage import stored

#: One task hashes so many levels of a part of a tree before its tops go on to the next.
LEVELS = 12


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value's size in bytes, ``:`` and the value as text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash_up(part: pa.Table, level: int, end: int) -> pa.Table:
    """The nodes of one part of a tree from ``level`` up to ``end``, each with its sibling, and last the part's top, which has none yet (null).

    A sibling is marked by the side on which it stands; a node that is alone has an empty one.
    """
    part = part.sort_by("place")
    tree, size, first = (part[c][0].as_py() for c in ("tree", "size", "place"))
    digests, out = part["digest"].to_pylist(), []
    while size > 1 and level < end:
        above = []
        for i in range(0, len(digests), 2):
            left, right = digests[i], digests[i + 1] if i + 1 < len(digests) else ""
            out.append((level, first + i, f">{right}" if right else "", None, size))
            if right:
                out.append((level, first + i + 1, f"<{left}", None, size))
            above.append(sha256((left + right).encode()).hexdigest())
        digests, first, size, level = above, first // 2, (size + 1) // 2, level + 1
    out.append((level, first, None, digests[0], size))
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = [pa.array([tree] * len(out), pa.string()), *map(pa.array, zip(*out, strict=True), kinds)]
    return pa.table(columns, names=["tree", "level", "place", "sibling", "digest", "size"])


def _by_part(nodes: DataFrame, level: int, kinds: str) -> DataFrame:
    end = level + LEVELS
    return nodes.groupBy("tree", F.shiftright("place", LEVELS)).applyInArrow(lambda part: _hash_up(part, level, end), kinds)


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The siblings of all nodes and the tops of the trees that stand on ``leaves (tree, place, digest)``."""
    sizes = leaves.groupBy(F.col("tree").alias("of")).agg(F.count("*").alias("size"))
    nodes = leaves.join(sizes, F.expr("tree <=> of")).select("tree", "place", "digest", "size")
    siblings, tops, level = None, None, 0
    while True:
        hashed = stored(_by_part(nodes, level, "tree string, level int, place long, sibling string, digest string, size long"), "nodes")
        below, top = hashed.filter("sibling is not null").select("tree", "level", "place", "sibling"), hashed.filter("sibling is null")
        done = top.filter("size = 1").select("tree", "digest")
        siblings, tops = (below, done) if siblings is None else (siblings.union(below), tops.union(done))
        nodes, level = top.filter("size > 1").select("tree", "place", "digest", "size"), level + LEVELS
        if nodes.isEmpty():
            return siblings, tops


def _climb(low: DataFrame, high: DataFrame, distance: int) -> DataFrame:
    """Lengthen the paths of ``low`` by those of the nodes in ``high`` that stand so many levels above them."""
    high = high.select(F.col("tree").alias("of"), F.col("level").alias("above"), F.col("place").alias("at"), F.col("path").alias("further"))
    met = F.expr(f"tree <=> of and level + {distance} = above and shiftright(place, {distance}) = at")
    return low.join(high, met, "left").withColumn("path", F.concat("path", F.coalesce("further", F.array().cast("array<string>")))).select(*low.columns)


def _paths(leaves: DataFrame, siblings: DataFrame) -> DataFrame:
    """``leaves (tree, place, ...)`` with ``path``, the siblings from the leaf to the top of its tree."""
    columns, height = leaves.columns, (siblings.agg(F.max("level")).first()[0] or 0) + 1
    leaves = leaves.withColumns({"level": F.lit(0), "path": F.array().cast("array<string>")})
    segments = siblings.select("tree", "level", "place", F.array("sibling").alias("path"))
    leaves, distance = _climb(leaves, segments.filter("level = 0"), 0), 1
    while distance < height:
        # every segment now covers ``distance`` levels, and only those that begin at multiples of it are needed
        leaves = _climb(leaves, segments.filter(f"level = {distance}"), distance)
        low, high = (segments.filter(f"level > 0 and level % {2 * distance} = {n}") for n in (0, distance))
        distance *= 2
        if distance < height:
            segments = stored(_climb(low, high, distance // 2), "segments")
    return leaves.select(*columns, "path")


def manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Digests and a proof for each of ``rows``.

    ``digest`` is a row's leaf (see ``row_digest``). The leaves of each ``group`` stand in ascending ``order`` (nulls first; rows that
    share it by their leaf), the groups in the order of their names as bytes (null first). Two neighbours become the SHA-256 of their digests as
    text, a single one at the end that of its own, until one is left; a group of one row has its leaf as digest.

    Returns ``kept`` (a struct of the columns named in ``keep``), ``leaf``, ``subroot`` (of the group), ``root`` and ``proof``: from the leaf to
    the root, ``<`` or ``>`` and the sibling that stands before or after the node, or an empty text where it is alone. Repeated rows are leaves of
    their own, other columns are ignored, and an empty table has an empty manifest.
    """
    leaves = stored(rows.select(F.struct(*(F.col(c) for c in keep) if keep else [F.lit(None).alias("none")]).alias("kept"),
                                F.col(group).cast("string").alias("tree"), F.col(order).alias("key"), digest.alias("digest")), "leaves")
    leaves = stored(numbered(leaves, "tree", "key", "digest"), "leaves")
    siblings, tops = _grow(leaves.select("tree", "place", "digest"))
    groups = numbered(tops.select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest"), "all", "name")
    groups = stored(groups.select(F.col("all").alias("tree"), "place", "name", "digest"), "groups")
    above, top = _grow(groups.select("tree", "place", "digest"))
    root = top.first()
    groups = _paths(groups, above).select("name", F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    return _paths(leaves, siblings).join(groups, F.expr("tree <=> name")).select(
        "kept", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), F.concat("path", "rest").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with its proof; it equals the manifest's root only if the row is unchanged."""
    at = lambda side, sibling: F.when(F.startswith(sibling, F.lit(side)), F.substring(sibling, 2, 64)).otherwise("")
    return F.aggregate(proof, leaf, lambda node, sibling: F.sha2(F.concat(at("<", sibling), node, at(">", sibling)), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings in a row."""
    return F.sha2(F.translate(F.array_join(proof, ""), "<>", ""), 256)
