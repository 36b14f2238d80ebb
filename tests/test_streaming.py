"""The streamed current-response table equals the batch one, whatever the arrival order."""

import datetime as dt

from pyspark.sql import functions as F

from effectlab.operators.responses import latest_responses
from effectlab.streaming.latest import LOG_SCHEMA, compact, current_responses, run_latest_responses_stream


def test_stream_matches_batch_after_restarts(spark, scratch):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        ok = i % 4 != 0
        rows.append((i, f"r{i % 2}", f"Q{i % 7}", 42 + i % 3, 1 + i // 21, base + dt.timedelta(minutes=i % 11), ok,
                     200 if ok else 500, "{}" if ok else None, None if ok else "x"))
    log = spark.createDataFrame(rows + rows[:9], LOG_SCHEMA)
    source = f"{scratch}/source"
    for part in (2, 0, 1):
        log.filter(F.pmod(F.col("response_id") * 7 + F.col("seed"), F.lit(3)) == part).write.mode("append").parquet(source)
        current = run_latest_responses_stream(spark, source, f"{scratch}/current", f"{scratch}/checkpoint")
    again = run_latest_responses_stream(spark, source, f"{scratch}/current", f"{scratch}/checkpoint")
    want = latest_responses(log)
    cols = want.columns
    assert sorted(current.select(*cols).collect()) == sorted(want.collect())
    assert sorted(again.select(*cols).collect()) == sorted(want.collect())
    # each micro-batch wrote only the keys that it changed
    changes = spark.read.parquet(f"{scratch}/current/changes")
    new = log.filter(F.pmod(F.col("response_id") * 7 + F.col("seed"), F.lit(3)) == 1).select("run_id", "id", "seed").distinct()
    assert changes.filter(changes["batch"] == changes.agg(F.max("batch")).first()[0]).count() == new.count()
    compact(spark, f"{scratch}/current")
    assert sorted(current_responses(spark, f"{scratch}/current").select(*cols).collect()) == sorted(want.collect())
    late = log.limit(1).withColumns({"response_id": F.lit(999).cast("bigint"), "requested_at": F.lit(base + dt.timedelta(days=1)), "call_ok": F.lit(True), "completion": F.lit("{}")})
    late.write.mode("append").parquet(source)
    last = run_latest_responses_stream(spark, source, f"{scratch}/current", f"{scratch}/checkpoint")
    assert sorted(last.select(*cols).collect()) == sorted(latest_responses(log.union(late)).collect())
