"""The current response per (run_id, id, seed), kept up to date while call logs arrive.

Arriving files are read as a stream. Repeated response ids are dropped with streaming de-duplication, and
the choice of the current response is a streaming aggregate (the same max-over-struct as the batch
job). Both keep their state in RocksDB, on disk and not in the executors' memory. A micro-batch appends only the keys that it
changed; readers take each key's last change. ``compact`` puts the changes so far into one table from time to time, apart from
the stream. The stream's checkpoint holds its state, so a restart neither loses nor double-counts rows, and a batch that is
repeated adds the same changes again, which readers count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effectlab.sources.store import read_appended, read_current, write_version

LOG_SCHEMA = ("response_id bigint, run_id string, id string, seed int, attempt int, requested_at timestamp, "
              "call_ok boolean, http_status int, completion string, error string")
KEYS = ("run_id", "id", "seed")
CURRENT_COLUMNS = ("run_id", "id", "seed", "response_id", "attempts", "ok", "completion", "requested_at")
CHANGES_SCHEMA = ("run_id string, id string, seed int, response_id bigint, attempts bigint, ok boolean, completion string, "
                  "requested_at timestamp, batch bigint")
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def current_responses_stream(logs: DataFrame) -> DataFrame:
    """Streaming aggregate: per key, the best attempt so far and the number of distinct attempts."""
    once = logs.dropDuplicates(["response_id"])
    ok = F.col("call_ok") & F.col("completion").isNotNull()
    best = F.max(F.struct(ok.alias("ok"), "requested_at", "response_id", "completion"))
    return once.groupBy(*KEYS).agg(best.alias("_b"), F.count("*").alias("attempts")).select(
        *KEYS, F.col("_b.response_id").alias("response_id"), "attempts", F.col("_b.ok").alias("ok"),
        F.col("_b.completion").alias("completion"), F.col("_b.requested_at").alias("requested_at"))


def _add_changes(table_path: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        rows = changed.select(*CURRENT_COLUMNS).withColumn("batch", F.lit(batch_id).cast("bigint"))
        rows.write.mode("append").partitionBy("batch").parquet(f"{table_path}/changes")
    return apply


def _last_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Each key's last change with its ``batch``: from the compacted table and the changes since then."""
    compacted, changes = read_current(spark, f"{table_path}/compacted"), read_appended(spark, f"{table_path}/changes", CHANGES_SCHEMA)
    if changes is None:
        changes = spark.createDataFrame([], CHANGES_SCHEMA)
    if compacted is not None:
        done = compacted.agg(F.max("batch")).first()[0]
        changes = compacted.unionByName(changes if done is None else changes.filter(F.col("batch") > done))
    payload = [c for c in CURRENT_COLUMNS if c not in KEYS]
    last = changes.groupBy(*KEYS).agg(F.max(F.struct("batch", "attempts", *(c for c in payload if c != "attempts"))).alias("_b"))
    return last.select(*KEYS, *(F.col("_b")[c].alias(c) for c in payload), F.col("_b.batch").alias("batch"))


def current_responses(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table as of the last finished micro-batch."""
    return _last_changes(spark, table_path).select(*CURRENT_COLUMNS)


def compact(spark: SparkSession, table_path: str) -> None:
    """Write the current table as a new version, from which readers go on. It may run while the stream is stopped or between batches."""
    write_version(_last_changes(spark, table_path), f"{table_path}/compacted")


def run_latest_responses_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None, schema: str = LOG_SCHEMA) -> DataFrame:
    """Process every log file under ``source_dir`` that is not processed yet, then stop.

    Returns the current table. Call again when more files have arrived; progress is kept in
    ``checkpoint_dir``.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    logs = reader.parquet(source_dir).select(*[f.split(" ")[0] for f in schema.split(", ")])
    name, rocksdb = STATE_STORE
    before = spark.conf.get(name, None)
    spark.conf.set(name, rocksdb)  # a query takes the session's setting when it starts
    try:
        query = (current_responses_stream(logs).writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(_add_changes(table_path)).trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)
    return current_responses(spark, table_path)
