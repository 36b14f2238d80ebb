import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from effectlab.llm import words
from effectlab.llm.words import NOT_ALPHANUMERIC, WordHasher, shingles


def _split(text):
    return (text or "").encode().lower().split()


def _check(texts, size=3):
    hashed, _, rows, _ = WordHasher()(pa.array(texts, pa.string()))
    expected = [_split(t) for t in texts]
    assert list(np.diff(rows)) == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    pairs = set(zip(flat, hashed.tolist(), strict=True))
    assert len(pairs) == len(set(flat)) == len(set(hashed.tolist()))
    runs, run_rows = shingles(hashed, rows, size)
    plain = [[tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))] if ws else [] for ws in expected]
    assert list(np.diff(run_rows)) == [len(p) for p in plain]
    flat = [r for p in plain for r in p]
    assert len(set(zip(flat, runs.tolist(), strict=True))) == len(set(flat)) == len(set(runs.tolist()))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.none() | st.text("aAbBé \n\t\x0b\x1c", max_size=30), max_size=8))
def test_words_and_shingles_equal_a_plain_split(texts):
    _check(texts)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 64)
    _check(["one two three " * 40, None, "x" * 500 + " y", "", "z" * 300, "z" * 300 + "\n one two"])


def test_slices_and_empty_arrays():
    whole = pa.array(["a b", "c", None, "d e f"])
    a = WordHasher()(whole.slice(1, 3))[0]
    b = WordHasher()(pa.array(["c", None, "d e f"]))[0]
    assert a.tolist() == b.tolist()
    assert len(WordHasher()(pa.array([], pa.string()))[0]) == 0


def test_punctuation_can_separate():
    a = WordHasher(NOT_ALPHANUMERIC)(pa.array(["Well, (then) go!"]))[0]
    b = WordHasher(NOT_ALPHANUMERIC)(pa.array(["well then go"]))[0]
    assert a.tolist() == b.tolist()
