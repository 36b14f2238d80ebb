import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from effectlab.llm.packing import pack, plan

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fill(counts):
    """Put every piece where the plan says; fails on an overlap, a gap or an overfull sequence."""
    slots, size, used = plan(np.array(counts)), len(counts) - 1, {}
    for n, count in enumerate(counts):
        mine = slots[slots[:, 0] == n]
        for nth in range(count):
            _, first, beside, sequence, offset = mine[np.searchsorted(mine[:, 1], nth, "right") - 1].tolist()
            used.setdefault(sequence + (nth - first) // beside, []).append((offset + (nth - first) % beside * n, n))
    for places in used.values():
        end = 0
        for offset, n in sorted(places):
            assert offset == end
            end += n
        assert end <= size
    return len(used)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=24))
def test_plans_place_every_piece_once(counts):
    _fill([0, *counts])


def test_few_sequences_are_needed():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5, 1, 20_000).astype(int) + 1, 512)
    assert _fill(np.bincount(lengths, minlength=513).tolist()) <= -(-lengths.sum() // 512) * 1.001 + 1


@pytest.mark.parametrize("size", [8, 64])
def test_pieces_hold_all_ids(spark, size):
    rng = random.Random(size)
    rows = [(i, " ".join(rng.choice(["one", "two's", "Drei!", "é"]) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(5, None), (None, "null id"), (7, ""), (900, "long " * 3000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").repartition(6)
    got = pack(df, FILE, size, with_ids=True).collect()
    tokenizer, texts, used = Tokenizer.from_file(FILE), {}, {}
    for r in got:
        assert r["length"] == len(r["ids"]) <= size
        assert r["start"] == r["piece"] * size
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        assert [p for p, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1].tolist()]
    for r in sorted(got, key=lambda r: r["start"]):
        if r["doc_id"] not in (5, 7):
            texts.setdefault(r["doc_id"], []).extend(r["ids"])
    assert texts == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in rows if i not in (5, 7)}
    assert len(used) <= -(-sum(r["length"] for r in got) // size) + 2


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
