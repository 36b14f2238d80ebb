import os
import zlib

import numpy as np
from pyarrow.fs import FileSystem
from tokenizers import Tokenizer

from effectlab.llm import token_files
from effectlab.llm.token_files import MARK, TokenFile, pack_ids, read_token_files, token_round_trip, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_any_token_is_read_from_a_few_bytes():
    rng = np.random.default_rng(5)
    ids = (rng.integers(0, 2**32, 20_000, dtype=np.uint64) >> rng.integers(0, 32, 20_000, dtype=np.uint64)).astype(np.uint32)
    for n in (0, 1, 511, 512, 513, 20_000):
        sizes, levels = pack_ids(ids[:n])
        data, taken = MARK + np.array([0, 0, len(sizes), *sizes], "<u8").tobytes() + levels, []
        tokens = TokenFile(lambda at, size, data=data, taken=taken: taken.append(size) or data[at:at + size])
        assert len(tokens) == n and tokens.run(0, n).tolist() == ids[:n].tolist()
        for at in rng.integers(0, n, 50).tolist() if n else []:
            taken.clear()
            assert tokens[at] == ids[at] and sum(taken) <= 4 * (1 + 64 + 8)
            assert tokens.run(at, at + 700).tolist() == ids[at:at + 700].tolist() if at + 700 <= n else True


def _rows():
    rows = [(i * 37 % 1000, f"Text {i}, with “signs”\n and  spaces" * (i % 9)) for i in range(400)]
    return [*rows, (5000, None), (None, "no id"), (5001, ""), (5002, "long text " * 5000), (3000, "same"), (3000, "same")]


def test_documents_come_back_in_order(spark, scratch):
    tokenizer, rows = Tokenizer.from_file(FILE), _rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(6)
    got = sorted(token_round_trip(df, FILE, with_ids=True).collect(), key=lambda r: r["start"])
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0]))]
    assert [(r["doc_id"], r["ids"]) for r in got] == want
    assert [r["start"] for r in got] == [0, *np.cumsum([len(ids) for _, ids in want])[:-1].tolist()]
    assert all(r["n_tokens"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in got)


def test_one_token_of_a_written_file(spark, scratch):
    df = spark.createDataFrame(_rows(), "doc_id long, text string")
    files = write_token_files(df, FILE, scratch)
    last = files.orderBy("file").collect()[-1]
    store, root = FileSystem.from_uri(scratch)
    tokens = token_files.open_tokens(store, f"{root}/{last['file']}")
    ids = read_token_files(files.filter(files["file"] == last["file"]), scratch, with_ids=True).orderBy("start").collect()[-1]["ids"]
    assert len(tokens) == last["n_tokens"] and [tokens[len(tokens) - len(ids) + i] for i in (0, len(ids) // 2, len(ids) - 1)] == [ids[0], ids[len(ids) // 2], 0]


def test_empty_table(spark):
    assert token_round_trip(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
