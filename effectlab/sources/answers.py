"""Answers of a model saved while a run goes on: a data source whose tasks call the model and write what it says.

A task closes a file after every few answers. If it is stopped, those files stay, and only the calls since the last one are lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

ANSWER_SCHEMA = pa.schema([("response_id", pa.int64()), ("run_id", pa.string()), ("id", pa.string()), ("seed", pa.int32()), ("attempt", pa.int32()),
                           ("requested_at", pa.timestamp("us", tz="UTC")), ("call_ok", pa.bool_()), ("http_status", pa.int32()),
                           ("completion", pa.string()), ("error", pa.string())])


class _AnswerWriter(DataSourceWriter):
    def __init__(self, answers_of: Callable, path: str, every: int):
        self.answers_of, self.path, self.every = answers_of, path, every

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        store, root = FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        held, asked = [], 0

        def save():
            # a name with an underscore is no part of the table, so readers never see half a file
            name = uuid.uuid4().hex
            rows = pa.Table.from_pylist([dict(zip(ANSWER_SCHEMA.names, r, strict=True)) for r in held], ANSWER_SCHEMA)
            pq.write_table(rows, f"{root}/_{name}", filesystem=store)
            store.move(f"{root}/_{name}", f"{root}/part-{name}.parquet")

        for answers in self.answers_of(iterator):
            held, asked = held + answers, asked + 1
            if asked == self.every:
                save()
                held, asked = [], 0
        if held:
            save()
        return WriterCommitMessage()


def save_answers(requests: DataFrame, answers_of: Callable[[Iterator], Iterator[list[tuple]]], path: str, every: int = 4) -> None:
    """Ask for every row of ``requests`` and add the answers to the append-only table at ``path``.

    ``answers_of`` runs in each task. It takes the task's requests and gives, for one after the other, its answers as tuples in the order of
    ``ANSWER_SCHEMA``. At most ``every`` requests' answers of a task are lost when it is stopped.
    """
    class Answers(DataSource):
        @classmethod
        def name(cls) -> str:
            return "model_answers"

        def writer(self, schema, overwrite):
            return _AnswerWriter(answers_of, path, every)

    requests.sparkSession.dataSource.register(Answers)
    requests.write.format("model_answers").mode("append").save()
