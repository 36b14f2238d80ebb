"""Token ids of many texts: each different word is tokenized once and then looked up.

``Encoder`` is for the tokenizer file ``word_bpe_49k.json`` and others that split at white space before anything else, ``ByteEncoder`` for
``byte_bpe_50k.json`` and others of byte-level pairs. The texts of a corpus repeat their words, so most of the work of an encoder is
repeated, too.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from effectlab.llm.words import BLOCK_BYTES, WordHasher, mix, text_bytes

SLOTS = 1 << 22
_SPACE, _LETTER, _PLAIN, _OTHER = range(4)
_CLASSES = np.full(256, _OTHER, np.uint8)
_CLASSES[33:127] = _PLAIN
_CLASSES[[*range(65, 91), *range(97, 123)]] = _LETTER
_CLASSES[[ord("'"), ord("<")]] = _OTHER
_CLASSES[[9, 10, 13, 32]] = _SPACE


class _Units(WordHasher):
    """Pieces of text that can be tokenized apart from each other.

    These are what white space separates. Where that holds nothing but Latin letters and plain ASCII signs, runs
    of letters and runs of signs are apart, too, so that ``word`` and ``word,`` share an entry.
    """

    def __init__(self):
        super().__init__(_CLASSES == _SPACE)

    def starts(self, part, rows):
        return _cut_inside(part, super().starts(part, rows))


def _cut_inside(part: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Cut the chunks that begin at ``chunks`` where Latin letters and signs meet; those with other characters stay whole."""
    kind = _CLASSES[part]
    lead = np.flatnonzero((part[:-1] >= 0xC3) & (part[:-1] <= 0xC9))  # U+00C0 to U+027F
    code = part[lead].astype(np.uint16) << 8 | part[lead + 1]
    lead = lead[(code != 0xC397) & (code != 0xC3B7) & (code != 0xC4B0)]  # no letters; one that splits in lower case
    kind[lead] = kind[lead + 1] = _LETTER
    if not len(chunks):
        return chunks
    apart = np.maximum.reduceat(kind, chunks) < _OTHER
    turns = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] != _SPACE) & (kind[:-1] != _SPACE)) + 1
    turns = turns[apart[np.searchsorted(chunks, turns, "right") - 1]]
    first = np.zeros(len(part), bool)
    first[chunks] = first[turns] = True
    return np.flatnonzero(first)


class _ByteUnits(WordHasher):
    """Pieces for byte-level encoders: white space belongs to the word after it, and capitals count."""

    def __init__(self):
        super().__init__(np.zeros(256, bool))
        self.values = np.random.default_rng(20240301).integers(1, 2**63, size=256, dtype=np.uint64)

    def __call__(self, texts):
        data, edges = text_bytes(texts)
        at = _cut_inside(data, _before_spaces(data, edges))
        hashes, i = [], 0
        while i < len(at):
            j = max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, "right")) - 1)
            j = len(at) if len(data) - at[i] <= BLOCK_BYTES else j
            a, b = int(at[i]), int(at[j]) if j < len(at) else len(data)
            up, down = self.powers(b - a)
            hashes.append(np.add.reduceat(self.values[data[a:b]] * up, at[i:j] - a) * down[at[i:j] - a])
            i = j
        return mix(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64), at, np.searchsorted(at, edges), data


def _before_spaces(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where texts begin, and where white space begins after a character that surely is none.

    Outside ASCII, all white space begins with the bytes C2, E1, E2 or E3.
    """
    first = np.zeros(len(data) + 1, bool)
    first[edges] = True
    space = _CLASSES[data] == _SPACE
    turns = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    one, two, three = (data[np.maximum(turns - n, 0)] for n in (1, 2, 3))
    lead = np.where(one < 0x80, one, np.where(two >= 0xC0, two, np.where(three >= 0xC0, three, 0xF0)))
    first[turns[(lead > 32) & (lead != 127) & (lead != 0xC2) & ((lead < 0xE1) | (lead > 0xE3))]] = True
    return np.flatnonzero(first[:-1])


class Encoder:
    """``tokenizers`` with a table of known words; gives the ids that encoding each whole text gives.

    The table is emptied when it is half full, so memory is bounded. Words are told apart by 64-bit hashes.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer, self.units = Tokenizer.from_str(tokenizer), _Units()
        mark = self.tokenizer.encode("\x01", add_special_tokens=False).ids
        self.between, self.mark = " \x01 ", mark[0] if len(mark) == 1 else None
        self._clear()

    def _keys(self, keys: np.ndarray, at: np.ndarray, data: np.ndarray) -> np.ndarray:
        keys |= np.uint64(1)
        for i in _with_brackets(data, at):  # special tokens are only special as written, not in capitals
            word = data[at[i]:at[i + 1] if i + 1 < len(at) else None].tobytes().strip(b" \t\r\n")
            keys[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little") | 1
        return keys

    def _word(self, data: np.ndarray) -> str:
        return data.tobytes().decode().strip(" \t\r\n")

    def _clear(self):
        self.keys, self.entry = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.first, self.count = np.zeros(SLOTS // 2 + 1, np.int64), np.zeros(SLOTS // 2 + 1, np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.uint32), 1
        self.count[0], self.known = 1, 1  # entry 0: the id 0 that ends a text

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's entry, or -1."""
        out, open_, step = np.full(len(keys), -1, np.int32), np.arange(len(keys)), 0
        while len(open_):
            at = (keys[open_] + np.uint64(step)) & np.uint64(SLOTS - 1)
            there = self.keys[at]
            hit = there == keys[open_]
            out[open_[hit]] = self.entry[at[hit]]
            open_, step = open_[~hit & (there != 0)], step + 1
        return out

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        flat, size = self._encode(words)
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(max(len(self.pool), len(flat)), np.uint32)])
        self.pool[self.used:self.used + len(flat)] = flat
        entries = np.arange(self.known, self.known + len(keys))
        self.first[entries], self.count[entries] = self.used + np.cumsum(size) - size, size
        self.used, self.known = self.used + len(flat), self.known + len(keys)
        step = 0
        while len(keys):
            at = (keys + np.uint64(step)) & np.uint64(SLOTS - 1)
            free = self.keys[at] == 0
            self.keys[at[free]] = keys[free]
            placed = free & (self.keys[at] == keys)
            self.entry[at[placed]] = entries[placed]
            keys, entries, step = keys[~placed], entries[~placed], step + 1

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row and each word's number of ids.

        Many words in one text with a mark between them take half the time of as many texts.
        """
        marked = self.mark is not None and not any(self.between.strip() in w for w in words)
        groups = [words[i:i + 512] for i in range(0, len(words), 512)] if marked else [[w] for w in words]
        flat, size = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for got in self.tokenizer.encode_batch_fast([self.between.join(g) for g in groups], add_special_tokens=False):
            ids = np.array(got.ids, np.uint32)
            marks = ids == self.mark if marked else np.zeros(len(ids), bool)
            flat.append(ids[~marks])
            size.append(np.diff(np.concatenate([[-1], np.flatnonzero(marks), [len(ids)]])) - 1)
        return np.concatenate(flat), np.concatenate(size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text followed by the id 0, and where each text begins (n + 1 entries)."""
        keys, at, rows, data = self.units(texts)
        keys = self._keys(keys, at, data)
        found = self._find(keys)
        if (found < 0).any():
            fresh, where = np.unique(keys[found < 0], return_index=True)
            if self.known + len(fresh) > SLOTS // 2:
                self._clear()
                fresh, where = np.unique(keys, return_index=True)
                found[:] = -1
            where = np.flatnonzero(found < 0)[where]
            for a in range(0, len(fresh), SLOTS // 4):
                part, ends = where[a:a + SLOTS // 4], np.append(at, len(data))
                self._learn(fresh[a:a + SLOTS // 4], [
                    self._word(data[at[i]:ends[i + 1]]) for i in part.tolist()])
            found = self._find(keys)
        entries = np.insert(found, rows[1:], 0)
        count = self.count[entries]
        ends = np.cumsum(count, dtype=np.int64)
        ids = self.pool[np.repeat(self.first[entries] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[rows + np.arange(len(rows))]


class ByteEncoder(Encoder):
    """The same for byte-level encoders that take a space with the word after it."""

    def __init__(self, tokenizer: str):
        super().__init__(tokenizer)
        self.units = _ByteUnits()
        # texts are cut at special tokens before anything else, so one of them keeps words apart
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)]
        self.between, self.mark = special[0] if special else ("", None)

    def _keys(self, keys, at, data):
        return keys | np.uint64(1)

    def _word(self, data):
        return data.tobytes().decode()


def _with_brackets(data: np.ndarray, at: np.ndarray) -> list[int]:
    return np.unique(np.searchsorted(at, np.flatnonzero(data == ord("<")), "right") - 1).tolist()


@cache
def encoder(tokenizer: str) -> Encoder:
    """One encoder per worker process, which keeps its table from task to task."""
    return Encoder(tokenizer)


@cache
def byte_encoder(tokenizer: str) -> ByteEncoder:
    return ByteEncoder(tokenizer)
