"""Token ids in files that give any token without decoding others: directly addressable codes.

An id is cut into chunks of eight bits. The first level holds the lowest chunk of every id and a bit that tells whether more follow; the next level
holds the second chunk of those ids, and so on. How many bits are set before a place is where the id goes on in the next level; a directory
holds that number for every 512 places, so that only a few bytes are counted. Small ids, which are the frequent ones, take one byte.

A file begins with its size in tokens and documents and the size of its levels. Then come the documents' ids and lengths (an Arrow stream), and
each level's chunks, bits and directory.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effectlab.llm.storage import shared_path, stored
from effectlab.llm.tokens import byte_encoder

MARK = b"TOKENS01"
#: A task begins a new file after so many tokens, and decodes so many at a time when it reads.
FILE_TOKENS, READ_TOKENS = 1 << 23, 1 << 20
#: Set bits are counted from the last multiple of this.
BLOCK = 512


def pack_ids(ids: np.ndarray) -> tuple[list[int], bytes]:
    """The number of chunks on each level, and the levels."""
    sizes, parts, rest = [], [], ids.astype(np.uint32)
    while len(rest) or not sizes:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        before = np.concatenate([[0], np.cumsum(more)])[:len(rest):BLOCK].astype("<u8")
        sizes.append(len(rest))
        parts += [rest.astype(np.uint8).tobytes(), bits.tobytes(), before.tobytes()]
        rest = rest[more] >> 8
    return sizes, b"".join(parts)


class TokenFile:
    """Reads single tokens or runs of them; ``read(at, size)`` gives bytes of the file."""

    def __init__(self, read: Callable[[int, int], bytes]):
        head = np.frombuffer(read(8, 24), "<u8").tolist()
        self.read, self.n_documents, documents, levels = read, *head
        self.sizes = np.frombuffer(read(32, 8 * levels), "<u8").tolist()
        self._documents, self._at, at = (32 + 8 * levels, documents), [], 32 + 8 * levels + documents
        for n in self.sizes:
            self._at.append((at, at + n, at + n + -(-n // 8)))
            at += n + -(-n // 8) + 8 * -(-n // BLOCK)

    def __len__(self) -> int:
        return self.sizes[0]

    def documents(self) -> pa.Table:
        """``doc_id`` and ``n_tokens`` in the order of the file."""
        return pa.ipc.open_stream(self.read(*self._documents)).read_all()

    def __getitem__(self, place: int) -> int:
        return int(self.run(place, place + 1)[0])

    def run(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids (on higher levels: what follows their first chunks) from ``start`` to before ``end``."""
        if start >= end:
            return np.empty(0, np.uint32)
        chunks, bits, directory = self._at[level]
        ids = np.frombuffer(self.read(chunks + start, end - start), np.uint8).astype(np.uint32)
        first = start // BLOCK * BLOCK
        more = np.unpackbits(np.frombuffer(self.read(bits + first // 8, -(-end // 8) - first // 8), np.uint8), bitorder="little").astype(bool)
        here = more[start - first:end - first]
        if here.any():
            before = int(np.frombuffer(self.read(directory + 8 * (start // BLOCK), 8), "<u8")[0]) + int(more[:start - first].sum())
            ids[here] |= self.run(before, before + int(here.sum()), level + 1) << np.uint32(8)
        return ids


def _write(batches, folder: str, tokenizer):
    encode, task = byte_encoder(tokenizer.value), TaskContext.get().partitionId()
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    held, documents, n = [], [], 0

    def write():
        nonlocal held, documents, n
        table, sink = pa.Table.from_batches(documents), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        listed = sink.getvalue().to_pybytes()
        sizes, levels = pack_ids(np.concatenate(held))
        name = f"{task:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{root}/{name}") as out:
            out.write(MARK + np.array([len(table), len(listed), len(sizes), *sizes], "<u8").tobytes() + listed)
            out.write(levels)
        row = pa.RecordBatch.from_pydict({"file": [name], "n_documents": [len(table)], "n_tokens": [n]})
        held, documents, n = [], [], 0
        return row

    number = 0
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            batch = whole.slice(at, 256)
            ids, rows = encode(batch["text"])
            held.append(ids.astype(np.uint32))
            documents.append(pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(rows))], ["doc_id", "n_tokens"]))
            n += len(ids)
            if n >= FILE_TOKENS:
                yield write()
                number += 1
    if documents:
        yield write()


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode ``documents (doc_id, text)`` into new files in ``folder``, in ascending order of doc_id (nulls first, texts of one id by their hash).

    Every whole text is encoded without special tokens and followed by the id 0; null counts as empty. ``folder`` is a URI that all executors
    reach. Returns a row for each file: ``file, start`` (tokens in the files before it), ``n_documents, n_tokens``. A task that is run
    again writes new files; only those named here count. Repeated rows are written like any others, other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    order = "doc_id", "hash"
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("hash")).repartitionByRange(*order).sortWithinPartitions(*order)
    files = stored(rows.select("doc_id", "text").mapInArrow(partial(_write, folder=folder, tokenizer=tokenizer), "file string, n_documents long, n_tokens long"), "files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file, not for each document
    return files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_documents", "n_tokens")


def open_tokens(store, path: str) -> TokenFile:
    source = store.open_input_file(path)
    return TokenFile(lambda at, size: source.read_at(size, at))


def _read(batches, folder: str, with_ids: bool):
    store, root = FileSystem.from_uri(folder)
    for batch in batches:
        for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
            tokens = open_tokens(store, f"{root}/{name}")
            documents = tokens.documents().combine_chunks()
            ends = np.cumsum(documents["n_tokens"].to_numpy())
            starts, a = ends - documents["n_tokens"].to_numpy(), 0
            while a < len(ends):  # whole documents of about READ_TOKENS together
                b = max(a + 1, int(np.searchsorted(ends, starts[a] + READ_TOKENS, "right")))
                first = int(starts[a])
                ids = tokens.run(first, int(ends[b - 1])).astype("<u4")
                sums = [zlib.crc32(ids[x - first:y - first]) for x, y in zip(starts[a:b].tolist(), ends[a:b].tolist(), strict=True)]
                part = documents.slice(a, b - a)
                columns = {"doc_id": part["doc_id"].combine_chunks(), "start": pa.array(starts[a:b] + start), "n_tokens": part["n_tokens"].combine_chunks(), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts[a:b], ends[b - 1]) - first, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
                a = b


def read_token_files(files: DataFrame, folder: str, id_type: str = "long", with_ids: bool = False) -> DataFrame:
    """The documents in ``files`` (as ``write_token_files`` returns them, or a selection).

    Returns ``doc_id, start`` (tokens of all documents before it), ``n_tokens`` (with the 0 at the end), ``ids_crc32`` (of the ids as little-endian
    32-bit numbers) and, if asked for, ``ids``.
    """
    kinds = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return files.select("file", "start").repartition("file").mapInArrow(partial(_read, folder=folder, with_ids=with_ids), kinds)


def token_round_trip(documents: DataFrame, tokenizer_file: str, folder: str | None = None, with_ids: bool = False) -> DataFrame:
    """Write all ``documents`` to token files and read them back."""
    folder = folder or shared_path(documents.sparkSession, "tokens")
    return read_token_files(write_token_files(documents, tokenizer_file, folder), folder, documents.schema["doc_id"].dataType.simpleString(), with_ids)
