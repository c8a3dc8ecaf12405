"""The corpus pipeline on small tables made up for the test."""

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    text = lambda i: f"Page {i}. " + " ".join(f"d{i}w{k}" for k in range(80))
    passage = " ".join(f"q{k}" for k in range(30))
    rows = [(i, text(i), "en", f"s{i % 3}", 1) for i in range(30)]
    rows += [(40, text(1) + " more", "en", "s0", 1), (41, text(2) + " " + passage, "en", "s1", 1), (42, "short", None, None, None), (43, None, None, None, None)]
    rows += [(44, text(44) + " password=abcdef123456", "en", None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns
    assert "abcdef123456" not in docs.where("doc_id = 44").first()["text"]
    mixed = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert mixed.keys() == {*range(30), 44}
    assert {i: r["text"] for i, r in mixed.items()} == {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["size"] == len(r["text"].split()) and 0 <= r["taken"] <= 3 * r["size"] for r in mixed.values())


def test_mix_returns_every_row(spark):
    """Made-up rows: repeated ones, some without number, text or source, and an empty table."""
    rows = [(1, "a b c", "en", "s", 5), (1, "a b c", "en", "s", 5), (None, "a b c", "en", None, 5), (2, None, None, None, None), (2, "", None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted(map(str, got.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r["taken"] for r in got.where("size = 0").collect()} == {0} and got.where("taken > 0").count() > 0
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_page_furniture_does_not_go_on(spark):
    """Made-up pages of one site with the same footer."""
    name = lambda i: chr(97 + i // 26) + chr(97 + i % 26)
    text = lambda i: " ".join(f"{name(i)}{name(k)}" for k in range(70))
    rows = [(i, f"{text(i)}\n\nAll about us\nend {name(i)}", "en", "site", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r["doc_id"]: r for r in corpus_pipeline.reject_poor_text(spark, docs, "").collect()}
    assert {i: r["text"] for i, r in found.items()} == {i: f"{text(i)}\n\nend {name(i)}" for i in range(30)}
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())


def test_rows_without_or_with_shared_numbers(spark):
    """Made-up rows: repeated ones, two texts under one number, and texts without a number."""
    text = lambda i: " ".join(f"d{i}w{k}" for k in range(80))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (2, "short"), (2, text(3)), (None, text(4)), (None, text(4)), (None, text(1)), (None, "short"), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", None, 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    good = corpus_pipeline.reject_poor_text(spark, docs, "")
    found = lambda d: sorted(((r["doc_id"] or 0, r["text"]) for r in d.collect()))
    assert found(good) == sorted((i or 0, t) for i, t in rows if t and t != "short")
    one_each = corpus_pipeline.keep_one_of_each_group(spark, good, "")
    assert one_each.columns == docs.columns
    assert found(one_each) == sorted([(1, text(1)), (2, text(2)), (2, text(3)), (0, text(4))])
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
