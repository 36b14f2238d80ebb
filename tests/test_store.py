"""The versioned store and loads that come one after the other."""

import datetime as dt

from effectlab.plans import jobs
from effectlab.sources.store import read_current, write_version
from effectlab.sources.tables import read_table


def test_the_last_write_counts_also_when_it_is_empty(spark, scratch):
    path = f"{scratch}/table"
    assert read_current(spark, path) is None
    for n in range(6):  # several within a second
        assert write_version(spark.range(n), path) == n + 1
        assert read_current(spark, path).count() == n
    write_version(spark.range(0), path)
    assert read_current(spark, path).count() == 0 and read_current(spark, path).columns == ["id"]


def test_versions_are_counted_over_several_loads(spark, data_root, scratch):
    schema = read_table(spark, str(data_root / "sf0.001"), "screen_effects").schema
    at = lambda day: dt.datetime(2024, 1, day)
    row = lambda i, day, gene="G", fdr=0.1: (i, "S", "P", gene, 1.0, fdr, 5.0, at(day), at(day))
    first = spark.createDataFrame([row(1, 1), row(1, 1), row(2, 3), row(9, 1, fdr=7.0)], schema)
    late = spark.createDataFrame([row(3, 2), row(2, 3), row(4, 1, "H")], schema)
    assert tuple(jobs.ingest_screen_effects_job(spark, first, scratch).first()) == (4, 1, 1, 1)
    for _ in range(2):  # a load that is repeated changes nothing
        assert tuple(jobs.ingest_screen_effects_job(spark, late, scratch).first()) == (3, 0, 0, 2)
        got = {r["gene"]: (r["effect_id"], r["n_versions"]) for r in read_current(spark, f"{scratch}/effects").collect()}
        assert got == {"G": (2, 3), "H": (4, 1)}
