"""Bucketed row numbers equal plain row numbers, for hot, null and tiny groups alike."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from effectlab.functions.columns import seeded_hash
from effectlab.functions.ranking import bucketed_row_number


def test_bucketed_ranks_equal_plain_ranks(spark):
    # one hot group with most rows, a null group, singletons, and repeated hashes broken by the tie column
    rows = [("hot", f"r{i}") for i in range(3000)] + [(None, f"n{i}") for i in range(40)]
    rows += [(f"g{i}", f"s{i}") for i in range(50)] + [("dup", "x"), ("dup", "x"), ("dup", "y")]
    df = spark.createDataFrame(rows, "grp string, item string").withColumn("_h", seeded_hash(5, F.col("item")))
    plain = df.withColumn("_rank", F.row_number().over(Window.partitionBy("grp").orderBy("_h", "item")))
    want = sorted((tuple(r) for r in plain.select("grp", "item", "_rank").collect()), key=repr)
    for bits in (1, 4, 10):
        got = bucketed_row_number(df, ["grp"], "_h", ["item"], bucket_bits=bits)
        # identical rows are interchangeable, so ranks are compared as a multiset of (group, item, rank)
        assert sorted((tuple(r) for r in got.select("grp", "item", "_rank").collect()), key=repr) == want


def test_bucketed_ranks_over_whole_table(spark):
    df = spark.range(5000).withColumn("_h", seeded_hash(9, F.col("id")))
    got = bucketed_row_number(df, [], "_h", ["id"], bucket_bits=6)
    assert sorted(r["_rank"] for r in got.collect()) == list(range(1, 5001))
    first = got.orderBy("_rank").first()
    assert first["_h"] == df.agg(F.min("_h")).first()[0]
