from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from effectlab.llm import integrity

H = lambda text: sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The top over ``leaves`` and each leaf's siblings, one level at a time."""
    paths, of = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(of):
            if at ^ 1 < len(leaves):
                paths[i].append(leaves[at ^ 1])
        leaves, of = [H("".join(leaves[i:i + 2])) for i in range(0, len(leaves), 2)], [at // 2 for at in of]
    return leaves[0], paths


def _expected(rows):
    digest = lambda values: H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    groups, out = {}, []
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], digest(row)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _tree([leaf for _, leaf in sorted(groups[n], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for n in names}
    root, above = _tree([trees[n][0] for n in names])
    for name, rest in zip(names, above, strict=True):
        leaves = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        out += [(i, leaf, trees[name][0], root, H("".join(path + rest))) for (i, leaf), path in zip(leaves, trees[name][1], strict=True)]
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [2, 12])
def test_digests_and_proofs_equal_those_of_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(integrity, "LEVELS", levels)
    sizes = {"en": 75, "é": 17, "z": 2, None: 5, "": 1, "de": 32}
    rows = [(i * 7 % 101, lang, f"text {i}" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "a"), (3, "en", "twice"), (3, "en", "twice")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, proof string").repartition(5)
    got = integrity.manifest(df, integrity.row_digest(*map(F.col, ("doc_id", "lang", "text"))), "lang", "doc_id", keep=("doc_id", "proof"))
    got = got.withColumns({"digest": integrity.proof_digest(F.col("proof")), "folded": integrity.folded(F.col("leaf"), F.col("proof")),
                           "other": integrity.folded(F.lit("0" * 64), F.col("proof"))}).collect()
    assert sorted(((r["kept"]["doc_id"], r["leaf"], r["subroot"], r["root"], r["digest"]) for r in got), key=str) == _expected(rows)
    assert all(r["folded"] == r["root"] != r["other"] for r in got)


def test_single_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None)], "id long, day string")
    leaf = integrity.row_digest(F.col("id"), F.col("day"))
    row, = integrity.manifest(df, leaf, "day", "id").collect()
    assert row["leaf"] == row["subroot"] == row["root"] == H("1:1-") and row["proof"] == []
    assert integrity.manifest(df.limit(0), leaf, "day", "id").count() == 0
