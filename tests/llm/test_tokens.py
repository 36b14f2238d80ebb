import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from effectlab.llm import tokens

FILE = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
plain, fast = Tokenizer.from_str(FILE), tokens.Encoder(FILE)
SIGNS = "abzABZ éÉßİŉ×÷ \n\t\r\x01\x0b\x1c\x85\xa0 '’“”—.,;:!?<|>0129٣́̇한語Σς😀"


BYTES = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
plain_bytes, fast_bytes = Tokenizer.from_str(BYTES), tokens.ByteEncoder(BYTES)


def _check_bytes(texts):
    ids, rows = fast_bytes(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:], strict=True)]
    assert got == [plain_bytes.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.none() | st.text(SIGNS + "\u2003\u3000\u2028\x1f", max_size=25) | st.text(max_size=12), max_size=6))
def test_byte_ids_equal_those_of_whole_texts(texts):
    _check_bytes(texts)


def test_byte_ids_of_special_cases(monkeypatch):
    for texts in ["don't  I'LL!  've '' s's (a) b1c2 <|endoftext|> x<|endoftext|>y", " ", "", None, "a\u00a0  b \u3000 c\n\n d ", "— “a” b"], [], [None], [""]:
        _check_bytes(texts)
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 16)
    _check_bytes(["one two, three  four\n" * 9, "x" * 50 + " y", "z"])


def _check(texts):
    ids, rows = fast(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:], strict=True)]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | st.text(SIGNS, max_size=25) | st.text(max_size=12), max_size=6))
def test_ids_equal_those_of_whole_texts(texts):
    _check(texts)


def test_contractions_and_special_tokens():
    _check(["don't, I'LL! 've '' s's", "<|startoftext|> a<|endoftext|>b <|ENDOFTEXT|> x<y", "!'s ,'t", "", None, "ÉTÉ,été. naïve—yes"])


def test_a_full_table_is_emptied(monkeypatch):
    monkeypatch.setattr(tokens, "SLOTS", 64)
    small = tokens.Encoder(FILE)
    for i in range(12):
        texts = [f"w{i}x{j} same words, again" for j in range(9)]
        ids, rows = small(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(rows[:-1], rows[1:], strict=True)] == [
            plain.encode(t, add_special_tokens=False).ids + [0] for t in texts]


@pytest.mark.parametrize("texts", [[], [None], [""], [" \n "]])
def test_nothing_to_encode(texts):
    _check(texts)
