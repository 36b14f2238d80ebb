import heapq
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from effectlab.llm import conversation_repair
from effectlab.llm.conversation_repair import repair, report

LEGAL = re.compile("(s?(ua)+)?")


def _cheapest(rows):
    """Cost, letters and remaining turns of the best repair: all states by rising cost, then letters."""
    seen, faults = set(), []
    for role, text in rows:
        text = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not text else "duplicate" if (role, text) in seen else None if text[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(rows) and LEGAL.fullmatch(roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in kept), faults
        state = at, roles[-1:]
        if state in done:
            continue
        done.add(state)
        ways = [(5, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            ways.append((2, "D", at + 1, None, None))
            if fault in (None, "truncated"):
                ways += [(5 * (fault is not None) + price, edit, at + 1, r, text) for price, edit, r in [(0, "K", role), (1, "R", "user"), (1, "R", "assistant")]]
        for price, edit, to, role, text in ways:
            now = roles + role[:1] if role else roles
            if role is None or re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + price, audit + edit, to, now, kept if role is None else (*kept, (role, text))))


def _conversations():
    rng, out = random.Random(11), []
    for conv in range(260):  # made-up turns, many of them with faults
        n = rng.choice([1, 2, 3, 4, 5, 6, 8, 12]) if conv else 300
        rows = []
        for turn in range(n):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = rng.choice(["system", "tool"]) if rng.random() < 0.1 else role
            rows.append((role, rng.choice([f"Turn {turn}.", f"Turn {turn}!", f"Turn {turn}? \n", "Same.", "", " \t", f"cut {turn}", f"Good {turn}."])))
        out.append(rows)
    return out


@pytest.mark.parametrize("split", [True, False])
def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark, monkeypatch, split):
    conversations = _conversations()
    rows = [(i, t, role, text, "x") for i, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    if split:  # ranges so small that the long conversation lies in several
        ordered = conversation_repair.ordered
        monkeypatch.setattr(conversation_repair, "ordered", lambda df, *order, then: ordered(df.repartition(7), *order, then=then))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "31")
    try:
        got = {r["conv_id"]: r for r in report(repair(df)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for i, turns in enumerate(conversations):
        cost, audit, text, faults = _cheapest(turns)
        initials = [r[:1] for r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        want = (i, 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256(text.encode()).hexdigest())
        assert tuple(got[i]) == want


def test_odd_rows(spark):
    rows = [(None, 3, None, None), (None, None, "user", "Hello."), (None, 7, "assistant", "Hi."), (None, 7, "assistant", "Hi."), (5, None, "assistant", "A.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = repair(df)
    assert [(r["edit"], r["role"], r["text"]) for r in turns.filter(F.col("conv_id").isNull()).orderBy("place", "at").collect()] == [
        ("K", "user", "Hello."), ("D", "", ""), ("K", "assistant", "Hi."), ("D", "assistant", "Hi.")]
    got = {r["conv_id"]: r for r in report(turns).collect()}
    assert (got[None]["gaps"], got[None]["blank"], got[None]["duplicate"], got[None]["cost"]) == (3, 1, 1, 4)
    assert (got[5]["gaps"], got[5]["audit"], got[5]["cost"]) == (0, "D", 2)
    assert report(repair(df.limit(0))).count() == 0
