"""Mend the structure of conversations with the fewest changes: an optional system turn, then user and assistant in turn.

Each turn is kept, given the other role, or deleted, and empty turns may be inserted; blank and repeated turns have to go. Every change has a
price. A conversation is then a graph: a node for each turn and each role that the last kept turn can have, and an arc for each way to treat the turn.

1. From the last turn back, each node gets the least price from there to the end. Arcs on cheapest ways remain.
2. Among equally cheap ways the one whose changes, as letters, come first in the alphabet counts. Arcs are ranked by the letters of one turn, then of
   two, four and so on: an arc's rank and that of the arc as many turns ahead give its rank for twice as many. The pointers to the nodes
   that far ahead double as well, and lead from the first node to all others on the way.

Turns are dealt out by ranges, so a very long conversation lies in many tasks. Each of them first tells what its part costs between any two
nodes at its ends; from these few numbers the driver finds where the parts join.
"""

from __future__ import annotations

from functools import cache, partial
from hashlib import sha256
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effectlab.llm.ordering import ordered
from effectlab.llm.storage import stored

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Nodes: nothing kept so far, then the role of the last kept turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may follow by the first letter of a role, and what an inserted or changed turn becomes.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = "sua-"
#: A turn's code is three times its role's place in ROLES, plus 1 if it is truncated or 2 if it has to go. END follows the last turn.
END = 12
#: So many turns are ranked together.
TOGETHER = 1 << 14


def _ways(code: int, node: int):
    """Price, letter and next node of each way to treat a turn."""
    if code == END:
        if node in (START, ASSISTANT):
            yield 0, "", START
        return
    role, fault = ROLES[code // 3], code % 3
    yield DELETE, "D", node
    if fault < 2:
        extra = TRUNCATED if fault else 0
        yield REROLE + extra, "R", NEXT[node]
        if (node, role) in FOLLOWS:
            yield extra, "K", FOLLOWS[node, role]


@cache
def _step(code: int, after: tuple) -> tuple[tuple, float, tuple]:
    """The least prices from before a turn, given those after it: less their minimum, that minimum, and the arcs ``(node, letters, next)``."""
    before, arcs = [], []
    for node in range(4):
        found, here = [], node
        for inserted in range(3):
            found += [(INSERT * inserted + price + after[to], "I" * inserted + letter, to) for price, letter, to in _ways(code, here)]
            here = NEXT[here]
        before.append(min(found)[0])
        arcs += [(node, letters, to) for price, letters, to in found if price == before[-1]]
    least = min(before)
    return tuple(b - least for b in before), least, tuple(arcs)


def _prices(codes: list[int], after: tuple) -> tuple[tuple, list[tuple]]:
    """The least prices from before the first turn, and each turn's arcs."""
    total, arcs = 0, []
    for code in reversed(codes):
        after, least, found = _step(code, after)
        total += least
        arcs.append(found)
    return tuple(a + total for a in after), arcs[::-1]


def _first_ways(arcs: list[tuple], ends: np.ndarray, starts: np.ndarray) -> tuple[list[tuple[int, str, int]], np.ndarray]:
    """The first of the cheapest ways in the alphabet, for parts of conversations that end before the turns ``ends``.

    ``arcs`` has those of all parts' turns in a row, ``starts`` the node where each part begins. Returns the arc taken at each turn, and the node
    where each part ends.
    """
    kinds = {a: i for i, a in enumerate(dict.fromkeys(arcs))}
    flat = [arc for a in kinds for arc in a]
    order = {letters: i + 1 for i, letters in enumerate(sorted({letters for _, letters, _ in flat}))}
    table = np.array([(node, order[letters], to) for node, letters, to in flat], np.int64).reshape(-1, 3)
    first = np.concatenate([[0], np.cumsum([len(a) for a in kinds])])
    kind = np.array([kinds[a] for a in arcs], np.int64)

    # a layer of four nodes for each turn and one where a part ends, whose nodes lead to themselves
    begins = np.concatenate([[0], ends[:-1]])
    layer = np.arange(len(kind)) + np.repeat(np.arange(len(ends)), ends - begins)
    last = ends + np.arange(len(ends))
    many = np.diff(first)[kind]
    which = np.repeat(first[kind] - np.cumsum(many) + many, many) + np.arange(many.sum())
    at = np.repeat(layer, many)
    stay = (last[:, None] * 4 + np.arange(4)).ravel()
    tail = np.concatenate([at * 4 + table[which, 0], stay])
    head = np.concatenate([(at + 1) * 4 + table[which, 2], stay])
    rank = np.concatenate([table[which, 1], np.zeros(len(stay), np.int64)])

    def best():
        by = np.lexsort((rank, tail))
        return by[np.concatenate([[True], tail[by][1:] != tail[by][:-1]])]  # every node has an arc, so the n-th is node n's

    pointers, turns, longest = [], 1, int((ends - begins).max())
    while True:
        chosen = best()
        pointers.append(head[chosen])
        if turns > longest:
            break
        onward = chosen[head]
        rank = np.unique(rank * (rank.max() + 1) + rank[onward], return_inverse=True)[1]
        head, turns = head[onward], 2 * turns
    on_way = (begins + np.arange(len(ends))) * 4 + starts
    for pointer in reversed(pointers):
        on_way = np.unique(np.concatenate([on_way, pointer[on_way]]))
    finish = np.isin(on_way // 4, last)
    return [flat[w] for w in which[chosen[on_way[~finish]]].tolist()], on_way[finish] % 4


def _roles(node: int, letters: str) -> str:
    """The new role of each turn that the letters stand for: ``u`` or ``a``, else ``-``."""
    out = ""
    for letter in letters:
        if letter in "IR":
            node = NEXT[node]
            out += ROLES[node - 1]
        else:
            out += "-"
    return out


def _parts(batches):
    """Whole parts ``(conversation and range, rows, codes)`` of turns that come in order."""
    key, rows, codes = None, [], []
    for batch in batches:
        for conversation, row, code in zip(*(batch[c].to_pylist() for c in ("conversation", "row", "code")), strict=True):
            if (now := (conversation, row >> 33)) != key:
                if rows:
                    yield key, rows, codes
                key, rows, codes = now, [], []
            rows.append(row)
            codes.append(code)
    if rows:
        yield key, rows, codes


def _mend(batches, seams: dict):
    """The letters of each turn and the roles they give."""
    held, n = [], 0

    def solve():
        arcs, ends, rows = [], [], []
        for (_, after, last), own, codes in held:
            arcs += _prices([*codes, END] if last else codes, after)[1]
            rows += [*own, None] if last else own
            ends.append(len(arcs))
        found, _ = _first_ways(arcs, np.array(ends), np.array([start for (start, *_), *_ in held]))
        out = []
        for row, (node, letters, _) in zip(rows, found, strict=True):
            if row is None:  # what is inserted after the last turn goes with it
                out[-1] = (out[-1][0], out[-1][1] + letters, out[-1][2] + _roles(node, letters))
            else:
                out.append((row, letters, _roles(node, letters)))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)], ["mended", "letters", "roles"])

    for key, rows, codes in _parts(batches):
        if held and n + len(rows) > TOGETHER:
            yield solve()
            held, n = [], 0
        held.append((seams.get(key, (START, (0, inf, inf, inf), True)), rows, codes))
        n += len(rows)
    if held:
        yield solve()


def _seams(coded: DataFrame) -> dict:
    """For conversations in several ranges: each part's first node, the prices after it, and whether it is the last part.

    A range shares at most two conversations with others, so there are at most twice as many parts as ranges.
    """
    part = F.shiftright("row", 33)
    long = coded.groupBy("conversation").agg(F.min(part).alias("a"), F.max(part).alias("b")).filter("a < b").select("conversation")
    turns = stored(coded.join(long, "conversation"), "long")
    ends = tuple(tuple(0 if i == j else inf for j in range(4)) for i in range(4))

    def between(batches):
        for key, _, codes in _parts(batches):
            yield pa.RecordBatch.from_pydict({"part": [list(key)], "numbers": [[p for end in ends for p in _prices(codes, end)[0]]]})

    def followed(batches):
        for key, _, codes in _parts(batches):
            arcs = _prices(codes, after[key])[1]
            yield pa.RecordBatch.from_pydict({"part": [list(key)], "numbers": [[float(_first_ways(arcs, np.array([len(arcs)]), np.array([n]))[1][0]) for n in range(4)]]})

    def of_parts(function):
        dealt = turns.repartition(part).sortWithinPartitions("row")
        return {tuple(r["part"]): r["numbers"] for r in dealt.mapInArrow(function, "part array<long>, numbers array<double>").collect()}

    costs, after, seams = of_parts(between), {}, {}
    if not costs:
        return seams
    in_order, final = sorted(costs), _prices([END], ends[START])[0]
    for key, following in reversed(list(zip(in_order, [*in_order[1:], None], strict=True))):
        if following is None or following[0] != key[0]:
            prices = final
        after[key] = prices
        prices = tuple(min(costs[key][4 * to + node] + prices[to] for to in range(4)) for node in range(4))
    ways, previous = of_parts(followed), None
    for key, following in zip(in_order, [*in_order[1:], None], strict=True):
        node = START if previous is None or previous[0] != key[0] else int(ways[previous][node])
        last = following is None or following[0] != key[0]
        seams[key], previous = (node, ends[START] if last else after[key], last), key
    return seams


def repair(conversations: DataFrame) -> DataFrame:
    """All turns of ``conversations (conv_id, turn, role, text)`` with what was done to them, and inserted ones.

    Turns stand in the order of ``turn`` (nulls first), role and text; null roles and texts count as empty. A turn's ``fault`` is the first of these
    that holds: ``blank`` (nothing but ASCII white space), ``duplicate`` (role and text came earlier, told by a 64-bit hash), ``truncated`` (its text doesn't
    end in ``.``, ``!`` or ``?``). Blank and repeated turns are deleted, truncated ones if that is cheaper than to keep them.

    Returns ``conv_id``; ``place`` and ``at``, the order within a conversation; ``edit``: K (kept), R (other role), D (deleted) or I (inserted); ``turn``,
    ``old_role``, ``role``, ``text`` and ``fault``. Inserted turns have no text, ``turn`` or ``old_role``. Rows without conv_id are one conversation,
    repeated rows are turns like any others, other columns are ignored.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = ordered(conversations.select("conv_id", "turn", *columns).withColumn("begin", F.left("text", F.lit(32))), "conv_id", "turn", "role", "begin", then=("text",))
    told, initial = F.rtrim("text", F.lit(SPACES)), F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 3).when(initial == "a", 6).otherwise(9)
    slim = turns.select("row", F.xxhash64("conv_id").alias("conversation"), F.xxhash64("role", "text").alias("said"), role.alias("role"),
                        (told == "").alias("blank"), F.right(told, F.lit(1)).isin(".", "!", "?").alias("ended"))
    first = slim.groupBy("conversation", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ended"), "truncated")
    coded = slim.join(first, "row", "left").withColumn("fault", fault)
    code = F.col("role") + F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    coded = stored(coded.select("conversation", "row", code.alias("code"), "fault"), "codes")

    dealt = coded.select("conversation", "row", "code").repartition(F.shiftright("row", 33)).sortWithinPartitions("row")
    mended = dealt.mapInArrow(partial(_mend, seams=_seams(coded)), "row long, letters string, roles string")
    done = turns.join(mended.join(coded.select("row", "fault"), "row"), "row").withColumn("at", F.explode(F.sequence(F.lit(1), F.length("letters"))))
    letter, new = F.substring("letters", F.col("at"), F.lit(1)), F.substring("roles", F.col("at"), F.lit(1))
    own = lambda c: F.when(letter != "I", F.col(c))
    return done.select("conv_id", F.col("row").alias("place"), "at", letter.alias("edit"), own("turn").alias("turn"), own("role").alias("old_role"),
                       F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role")).alias("role"),
                       F.coalesce(own("text"), F.lit("")).alias("text"), own("fault").alias("fault"))


class _Report:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.first, self.last, self.before = conv_id, 0, None, None, None
        self.faults, self.illegal, self.cost, self.audit, self.said, self.hash = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, [], False, sha256()

    def add(self, edit, turn, old_role, role, text, fault):
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au")
            self.before = old_role[:1]
        if edit != "D":
            self.hash.update(("\n" * self.said + f"{role}:{text}").encode())
            self.said = True

    def row(self):
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest())


def _report(batches, names: list[str]):
    now, done = None, []

    def rows():
        kinds = [batch["conv_id"].type, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "turn", "old_role", "role", "text", "fault")), strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Report(conv_id)
            now.add(*turn)
        if done:
            yield rows()
            done = []
    if now:
        done = [now.row()]
        yield rows()


def report(turns: DataFrame) -> DataFrame:
    """A row for each conversation in what ``repair`` returns.

    ``gaps`` (numbers missing between the first and last turn), turns that were ``blank, duplicate, truncated``, ``illegal`` (neighbouring turns whose
    roles don't follow each other), ``cost``, ``audit`` (all edits) and ``repaired_sha256``, of all remaining turns as ``role:text``, joined by line feeds.
    A digest needs its text in order, so a conversation goes through one task, which holds no more than a batch of it.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "at")
    kinds = f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string, repaired_sha256 string"
    return dealt.mapInArrow(partial(_report, names=names), kinds)
