"""Read a large JSON object entry by entry, holding one entry at a time."""

from __future__ import annotations

import io
import json
import re

import pyarrow as pa
from pyarrow import fs

CHUNK = 1 << 20
BATCH_CHARS = 1 << 22
_SPACE = re.compile(r"[ \t\r\n]*")
_DECODER = json.JSONDecoder()


class _Text:
    """A window over a text stream that grows only as far as the value being read."""

    def __init__(self, stream):
        self.stream, self.text, self.at, self.ended = stream, "", 0, False

    def more(self) -> bool:
        # reading as much again as is held keeps a long value from being parsed many times
        new = self.stream.read(max(CHUNK, len(self.text) - self.at))
        self.text, self.at, self.ended = self.text[self.at:] + new, 0, not new
        return bool(new)

    def next_sign(self) -> str:
        while True:
            self.at = _SPACE.match(self.text, self.at).end()
            if self.at < len(self.text):
                return self.text[self.at]
            if not self.more():
                return ""

    def take(self, signs: str) -> str:
        sign = self.next_sign()
        if not sign or sign not in signs:
            raise ValueError(f"expected one of {signs}")
        self.at += 1
        return sign

    def value(self):
        """The next JSON value and its text."""
        self.next_sign()
        while True:
            try:
                found, end = _DECODER.raw_decode(self.text, self.at)
                if end < len(self.text) or self.ended:  # a number may go on in the next piece
                    text, self.at = self.text[self.at:end], end
                    return found, text
            except json.JSONDecodeError:
                if self.ended:
                    raise
            self.more()


def entries(stream):
    """(key, value) of each entry of the one JSON object in a text stream; strings bare, null as None, all else as written.

    Raises ValueError when the stream holds anything else.
    """
    text = _Text(stream)
    text.take("{")
    if text.next_sign() == "}":
        text.take("}")
    else:
        sign = ","
        while sign == ",":
            key, _ = text.value()
            if not isinstance(key, str):
                raise ValueError("a key is a string")
            text.take(":")
            value, written = text.value()
            yield key, value if value is None or isinstance(value, str) else written
            sign = text.take(",}")
    if text.next_sign():
        raise ValueError("text after the object")


def _open(file: str):
    if file.startswith("file:"):
        system, path = fs.LocalFileSystem(), re.sub("^file:/+", "/", file)
    else:
        system, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
    return io.TextIOWrapper(system.open_input_stream(path), encoding="utf-8-sig", errors="replace", newline="")


def _readable(file: str) -> bool:
    with _open(file) as stream:
        try:
            for _ in entries(stream):
                pass
        except (ValueError, RecursionError):
            return False
    return True


def cached_entries(batches):
    """(file, key, result) of every file that is one JSON object; a file is checked to its end before its entries are given out."""
    for file in (f for batch in batches for f in batch["file"].to_pylist()):
        if not _readable(file):
            continue
        with _open(file) as stream:
            rows, held = [], 0
            for key, result in entries(stream):
                rows.append((file, key, result))
                held += len(key) + len(result or "")
                if held > BATCH_CHARS:
                    yield _batch(rows, "key", "result")
                    rows, held = [], 0
            yield _batch(rows, "key", "result")


def unreadable_files(batches):
    """(file, text) of every other file."""
    for file in (f for batch in batches for f in batch["file"].to_pylist()):
        if not _readable(file):
            with _open(file) as stream:
                yield _batch([(file, stream.read())], "text")


def _batch(rows, *names: str) -> pa.RecordBatch:
    names = ("file", *names)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(len(names))], names)
