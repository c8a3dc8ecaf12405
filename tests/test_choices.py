"""Recommendations, choosing and saving classifiers, and filling client profiles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes

from visitlens.operators import classifier as clf
from visitlens.operators.recommend import numbered
from visitlens.operators.stages import visit_rows
from visitlens.plans import classifier, ratings
from visitlens.sources import read_table


def test_recommended_films_are_unrated_and_ranked(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = ratings.film_recommendations(spark, folder).toPandas()
    table = read_table(spark, folder, "film_ratings").toPandas()
    table = table[table["rating"].str.strip().str.fullmatch(r"[+-]?[0-9]+")]
    rated, films = table.groupby("user_id")["film_id"].agg(set), set(table["film_id"])
    mean = table["rating"].astype(int).groupby(table["film_id"]).mean()
    chosen, passed = [], []
    assert set(got["user_id"]) == {u for u, own in rated.items() if films - own}
    for user, own in got.sort_values("rank").groupby("user_id"):
        left = films - rated[user]
        assert list(own["rank"]) == list(range(1, min(10, len(left)) + 1))
        assert set(own["film_id"]) <= left and own["film_id"].is_unique and own["score"].is_monotonic_decreasing
        if len(left) > 10:
            chosen += [mean[f] for f in own["film_id"]]
            passed += [mean[f] for f in left - set(own["film_id"])]
    assert sum(chosen) / len(chosen) > sum(passed) / len(passed)


def test_numbers_have_no_gaps(spark):
    values = spark.range(5000).selectExpr("concat('v', id % 3000) AS v")
    numbers = sorted(r["n"] for r in numbered(values, "v", "n").collect())
    assert numbers == list(range(3000))


def test_an_unfitted_pipeline_is_saved_loaded_and_fitted(spark, sf001, tmp_path):
    pipeline = classifier.staged_pipeline(NaiveBayes(smoothing=0.5))
    pipeline.write().save(str(tmp_path / "unfitted"))
    loaded = Pipeline.load(str(tmp_path / "unfitted"))
    assert loaded.getStages()[1].classifier.getSmoothing() == 0.5
    rows = visit_rows(read_table(spark, sf001, "labelled_weblogs"))
    answers = [{tuple(r) for r in p.fit(rows).transform(rows).select("uid", clf.LABEL, "prediction").collect()} for p in (pipeline, loaded)]
    assert answers[0] == answers[1]


def test_the_best_classifier_is_saved_fitted_and_unfitted(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.1"
    rows = classifier.choose_audience_classifier(spark, folder, str(tmp_path)).toPandas()
    bags = classifier.training_bags(spark, folder)
    sizes = bags.groupBy(clf.LABEL).count().toPandas()["count"]
    assert list(rows["candidate"]) == ["logistic_0.001", "logistic_0.01", "logistic_0.1", "naive_bayes"]
    assert set(rows["bags"]) == {sizes.sum()} and rows["chosen"].sum() == 1
    best = rows[rows["chosen"]].iloc[0]
    assert best["correct"] == rows["correct"].max() > sizes.max()
    assert clf.load_model(f"{tmp_path}/model").transform(bags.limit(5)).count() == 5
    assert type(Pipeline.load(f"{tmp_path}/unfitted").getStages()[1].classifier).__name__ in ("LogisticRegression", "NaiveBayes")


def test_profiles_are_filled_only_where_values_lack(spark):
    bags = spark.createDataFrame([(f"t{i}", "F:25-34" if i % 2 else "M:>=55", ["a.example" if i % 2 else "b.example"]) for i in range(20)], "uid string, gender_age string, domains array<string>")
    model = clf.train(bags)
    clients = spark.createDataFrame([("1", None, None), ("2", "M", None), ("3", None, 16), ("4", None, 30), ("5", "F", 30)], "uid string, gender string, age int")
    visits = "array<struct<url:string,timestamp:long>>"
    logs = spark.createDataFrame([(u, [("http://a.example/", None)]) for u in "1235"] + [("4", [("ftp://x", 1)])], f"uid string, visits {visits}")
    got = {tuple(r) for r in clf.complete_profiles(clients, logs, model).collect()}
    assert got == {("1", "F", "25-34", True), ("2", "M", "25-34", True), ("3", "F", "0", True), ("4", None, "25-34", False), ("5", "F", "25-34", False)}
