import corpus_pipeline

ITEM = "which of these seven rivers flows through the largest number of countries"


def test_only_the_leaked_rows_of_an_id_are_dropped(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"Quiz: {ITEM}?"), (None, "a clean text"), (None, None), (7, f"{ITEM}, and why"), (7, "another clean text"), (8, "a clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_leaks(spark, docs, scratch).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[2], rows[4], rows[5]]))
