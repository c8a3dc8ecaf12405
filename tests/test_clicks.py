"""Click-log cleaning, cohort and relevance on small hand-made rows."""

from __future__ import annotations

import pytest

from visitlens.operators import clicks as ops
from visitlens.plans import clicks as jobs
from visitlens.sources import read_click_log, read_cohort_document

RAW_SCHEMA = "uid string, ts string, url string"


def _raw(spark, rows):
    return spark.createDataFrame([(u, "1704067200.5", url) for u, url in rows], RAW_SCHEMA)


def test_cleaning_cases(spark):
    rows = [
        ("11", "http%3A%2F%2Fnews.example%2Fa"),
        ("11", "http%3A//www.shop.example/"),
        ("12", "https%3A%2F%2Fm.Shop.example%2F%3Fq%3Da+b"),
        ("12", "http%3A%2F%2Fb%C3%BCcher.example"),
        (" 15 ", "http://user:pw@www.www.host_name.example:8080/x"),
        ("13", None),
        ("-", "http%3A%2F%2Fnews.example"),
        ("", "http%3A%2F%2Fnews.example"),
        ("0", "http%3A%2F%2Fnews.example"),
        ("abc", "http%3A%2F%2Fnews.example"),
        ("14", "http%3A%2F%2Fa%zz"),
        ("14", "http%3A%2F%2Fa%FF"),
        ("14", "ftp%3A%2F%2Fnews.example"),
        ("14", "HTTP%3A%2F%2Fnews.example"),
        ("14", "http%3A%2F%2F%2Fpath"),
    ]
    got = sorted(tuple(r) for r in ops.clean_click_log(_raw(spark, rows)).collect())
    assert got == sorted(
        [
            (11, "news.example"),
            (11, "shop.example"),
            (12, "m.Shop.example"),
            (12, "bücher.example"),
            (15, "www.host_name.example"),
        ]
    )
    reasons = sorted(r["reason"] for r in ops.click_log_rejects(_raw(spark, rows)).collect())
    assert reasons == sorted(
        ["no_url"] + ["bad_uid"] * 4 + ["bad_escape"] * 2 + ["not_http"] * 2 + ["no_host"]
    )


def test_rejects_and_clean_partition_the_log(spark, sf001):
    total = spark.read.parquet(f"{sf001}/click_log.parquet").count()
    clean = jobs.clean_click_log(spark, sf001).count()
    rejected = jobs.click_log_rejects(spark, sf001).count()
    assert clean + rejected == total


def _clicks(spark, pairs):
    return spark.createDataFrame(pairs, "uid bigint, domain string")


def test_relevance_small_case(spark):
    clicks = _clicks(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (1, "b"), (2, "d"), (3, "c")])
    cohort = spark.createDataFrame([(1,), (2,)], "uid bigint")
    got = {r["domain"]: r["relevance"] for r in ops.domain_relevance_scores(clicks, cohort).collect()}
    assert set(got) == {"a", "b", "d"}
    assert got["a"] == pytest.approx(0.45)
    assert got["b"] == pytest.approx(0.2) and got["d"] == pytest.approx(0.2)
    top = [r["domain"] for r in ops.top_relevant(ops.domain_relevance_scores(clicks, cohort)).collect()]
    assert top == ["a", "b", "d"]
    doubled = spark.createDataFrame([(1,), (2,), (2,)], "uid bigint").distinct()
    again = {r["domain"]: r["relevance"] for r in ops.domain_relevance_scores(clicks, doubled).collect()}
    assert again == got


def test_relevance_large_cohort_path_agrees(spark, monkeypatch):
    clicks = _clicks(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (1, "b"), (2, "d"), (3, "c")])
    cohort = spark.createDataFrame([(1,), (2,)], "uid bigint")
    small = sorted(tuple(r) for r in ops.domain_relevance_scores(clicks, cohort).collect())
    monkeypatch.setattr(ops, "COHORT_BROADCAST_ROWS", 1)
    big = sorted(tuple(r) for r in ops.domain_relevance_scores(clicks, cohort).collect())
    assert small == big


def test_relevance_laws(spark, sf001):
    scores = jobs.domain_relevance_scores(spark, sf001).collect()
    assert scores
    assert all(0 < r["relevance"] <= 1 and r["cohort_visits"] <= r["visits"] for r in scores)


def test_cohort_members_trims_and_dedupes(spark):
    ids = spark.createDataFrame([("5",), (" 5",), ("n/a",), ("",), ("7 ",)], "uid string")
    assert sorted(r["uid"] for r in ops.cohort_members(ids).collect()) == [5, 7]


def test_text_readers(spark, tmp_path):
    log = tmp_path / "clicks.tsv"
    log.write_text("1\t1704067200.1\thttp%3A%2F%2Fa.example\n2\t1704067200.2\n-\t1\thttp%3A%2F%2Fb\n")
    raw = read_click_log(spark, str(log)).collect()
    assert [r["url"] for r in raw] == ["http%3A%2F%2Fa.example", None, "http%3A%2F%2Fb"]
    assert raw[2]["uid"] == "-"
    cohort = tmp_path / "cohort.json"
    cohort.write_text('{"autousers": ["1", "2", "2"]}')
    assert sorted(r["uid"] for r in read_cohort_document(spark, str(cohort)).collect()) == ["1", "2", "2"]


def test_report_is_one_ranked_file(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    report = jobs.relevant_domains_report(spark, sf001, output=out)
    parts = [p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert len(lines) == report.count() <= 200
    values = [float(line.split("\t")[1]) for line in lines]
    assert values == sorted(values, reverse=True)
