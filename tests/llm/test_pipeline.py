"""The corpus pipeline end to end on the small tables."""

import corpus_pipeline


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, seen, tables)
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").exceptAll(seen.select("doc_id")).isEmpty() or name == "mixing"
        seen = kept.checkpoint()
        assert seen.count() > 0.7 * docs.count()
    last = corpus_pipeline.in_shards(spark, seen, tables)
    assert last.count() == seen.count() and {"shard", "slot"} <= set(last.columns)


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    # Made-up texts; the last word makes a near copy.
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcde")
    rows = [(1, a), (7, a + " x"), (7, b), (5, c), (5, c), (5, c), (None, d), (None, d + " x"), (None, e), (9, e + " x"),
            (None, ""), (None, ""), (3, None)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, number int").repartition(4)
    kept = corpus_pipeline.without_near_copies(spark, docs.checkpoint(), "")
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in kept.collect()))
    assert [g for g in got if not g[1].startswith("d")] == [(0, ""), (0, ""), (1, a), (3, ""), (5, c), (7, b), (9, e + " x")]
    assert len([g for g in got if g[1].startswith("d")]) == 1


def test_pipeline_on_empty_and_odd_tables(spark, data_dir, scratch):
    assert corpus_pipeline.run(spark, f"{data_dir}/odd").count() > 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
