"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from effectlab.session import work_dir


def shared_path(spark, name: str) -> str:
    """A path that no earlier run has used, below the session's checkpoint folder."""
    return f"{work_dir(spark)}/llm-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and go on from the written copy.

    Later steps then read the files instead of computing ``df`` again, also after executors are lost.
    The files stay until the owner of the checkpoint folder clears it.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
