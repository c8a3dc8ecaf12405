"""Rating histograms and the client mart on small hand-made rows."""

from __future__ import annotations

import json
from visitlens.operators import ratings as ops
from visitlens.sources import read_ratings, write_json_report


def _ratings(spark):
    rows = [("u", "10", "5", 1), ("u", "10", "3", 2), ("u", "10", "5", 3), ("u", "20", "1", 4),
            ("u", "30", "3", 5), ("u", "20", "3", 6), ("u", "40", None, 7)]
    return spark.createDataFrame(rows, "user_id string, film_id string, rating string, ts long")


def test_histograms(spark):
    r = _ratings(spark)
    row = ops.rating_histogram(r, "10").first()
    assert row["hist_all"] == [1, 3, 2] and row["hist_film"] == [1, 2]
    assert ops.rating_histogram(r, "99").first()["hist_film"] == []
    scaled = ops.rating_histogram(r, "10", ops.DEFAULT_SCALE).first()
    assert scaled["hist_film"] == [0, 0, 1, 0, 2] and scaled["hist_all"] == [1, 0, 3, 0, 2]


def test_histogram_report_replaces_earlier(spark, tmp_path):
    out = str(tmp_path / "report")
    write_json_report(ops.rating_histogram(_ratings(spark), "10"), out)
    write_json_report(ops.rating_histogram(_ratings(spark), "20"), out)
    lines = [ln for p in (tmp_path / "report").glob("part-*") for ln in p.read_text().splitlines()]
    assert [json.loads(ln) for ln in lines] == [{"hist_film": [1, 1], "hist_all": [1, 3, 2]}]


def test_ratings_reader(spark, tmp_path):
    path = tmp_path / "u.data"
    path.write_text("7\t31\t5\t900000001\n8\t32\t2\t900000002\n9\t33\t4\t900000003\n")
    got = [(r["film_id"], r["rating"], r["ts"]) for r in read_ratings(spark, str(path)).collect()]
    assert got == [("31", "5", 900000001), ("32", "2", 900000002), ("33", "4", 900000003)]


def test_film_histograms_agree_with_report(spark):
    r = _ratings(spark)
    long = {(x["film_id"], x["rating"]): x["n"] for x in ops.film_rating_histograms(r).collect()}
    film10 = [long[("10", k)] for k in sorted(k for f, k in long if f == "10")]
    assert film10 == ops.rating_histogram(r, "10").first()["hist_film"]


def _mart_inputs(spark):
    clients = spark.createDataFrame(
        [("u1", "F", 24), ("u2", "M", 25), ("u3", "F", 17), ("u4", None, None), ("u5", "M", 150)],
        "uid string, gender string, age int",
    )
    shop = spark.createDataFrame(
        [("u1", "Home-Garden"), ("u1", "home garden"), (None, "Home-Garden"), ("u9", "Home-Garden"),
         ("u9", "Books"), ("u2", None)],
        "uid string, category string",
    )
    logs = spark.createDataFrame(
        [("u1", [("http://news.example/a", 1)]), ("u2", [("https://unknown.example", 2)])],
        "uid string, visits array<struct<url:string,timestamp:long>>",
    )
    cats = spark.createDataFrame([("news.example", "news")], "domain string, category string")
    return clients, shop, logs, cats
