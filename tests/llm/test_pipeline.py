from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, sf01):
    docs = documents = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf01).cache()
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema.names == documents.schema.names
        assert docs.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] == sizes[5] > 0.5 * sizes[0]
    assert docs.where("n_tokens <> size(ids)").isEmpty()


def test_rows_are_rejected_by_id_and_text(spark, tmp_path):
    story = " ".join(f"word{i}" for i in range(100))
    other = " ".join(f"term{i}" for i in range(100))
    leak = " ".join(f"answer{i}" for i in range(12))
    rows = [(1, story), (1, story), (1, "a clean text that shares its id with a story"), (2, story + " end"), (None, story + " fin"),
            (None, other), (None, other), (None, other + " end"), (None, f"{leak} was written at the end of a long and quite different page"), (3, leak), (3, "a clean text that shares its id with a leak")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert [x for x in found if x[1].startswith("word")] == [(1, story)]
    assert len([x for x in found if x[1].startswith("term")]) == 1
    assert len(found) == 6
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.keep_uncontaminated(spark, kept, str(tmp_path)).collect()
    assert sorted(r.text for r in clean) == sorted(text for _, text in found if leak not in text)


def test_extra_columns_pass_through_unchanged(spark, sf01):
    names = ["doc", "text_key", "gone", "score", "hash", "n"]
    rows = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, sf01)
        assert kept.schema.names == rows.schema.names
        assert kept.where(" AND ".join(f"{n} = concat('{n}', doc_id)" for n in names)).count() == kept.count() > 0


def test_an_empty_table_stays_empty(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf01).count() == 0
