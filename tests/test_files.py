import io
import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from effectlab.sources import json_maps
from effectlab.sources.files import read_csv, read_response_logs, write_csv


def _tasks(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * batch.num_rows, pa.int64())], ["task"])


def test_rows_of_a_single_file_are_computed_by_many_tasks(spark, scratch):
    rows = spark.range(0, 40, numPartitions=4).mapInArrow(_tasks, "task long")
    write_csv(rows, f"{scratch}/out", single_file=True)
    assert len(list(Path(f"{scratch}/out").glob("part-*"))) == 1
    got = read_csv(spark, f"{scratch}/out", "task long").collect()
    assert len(got) == 40 and len(set(got)) == 4


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_json_maps_are_read_entry_by_entry(monkeypatch, chunk):
    monkeypatch.setattr(json_maps, "CHUNK", chunk)
    held = {"a": {"x": [1, {"y": "}"}]}, 'k"ey\u00e9': "text, with \"quotes\" {", "n": 12345, "none": None, "t": True, "long": "z" * 5000, "": []}
    for indent in (None, 2):
        got = dict(json_maps.entries(io.StringIO(json.dumps(held, indent=indent) + "\n")))
        assert {k: v if isinstance(held[k], str) or v is None else json.loads(v) for k, v in got.items()} == held
    assert list(json_maps.entries(io.StringIO(" { } "))) == []
    for bad in ("", "[1]", "null", '{"a": 1', '{"a": 1} x', '{"a" 1}', '{1: 2}', '{"a": 1,}', '{"a": }', '{"a": 1}{"b": 2}'):
        with pytest.raises(ValueError):
            list(json_maps.entries(io.StringIO(bad)))


def test_a_cut_off_cache_is_set_aside_whole(spark, scratch):
    caches = {"one two.json": '{"a": {"b":  1}, "c": "d"}', "cut.json": '{"a": 1, "b": {"c"', "empty.json": "", "none.json": "{}"}
    for name, text in caches.items():
        (Path(scratch) / name).write_text(text)
    entries, unreadable = read_response_logs(spark, scratch)
    assert {(r["key"], r["result"]) for r in entries.collect()} == {("a", '{"b":  1}'), ("c", "d")}
    assert {(r["file"].rsplit("/", 1)[1], r["text"]) for r in unreadable.collect()} == {(n, caches[n]) for n in ("cut.json",)}
