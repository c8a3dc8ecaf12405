"""Time features, domain vectors, bags and the classifier on small hand-made rows."""

from __future__ import annotations

import pyarrow as pa
import pytest

from visitlens.operators import classifier as clf
from visitlens.operators.common import dense_rows, slices
from visitlens.operators.stages import DomainBagger, DomainClassifier, visit_rows
from visitlens.operators.weblogs import domain_bags, flatten_visits, weblog_rejects
from visitlens.plans import classifier as jobs

LOGS = "uid string, visits array<struct<url:string,timestamp:long>>"


def _visits(spark, rows):
    return spark.createDataFrame(rows, "uid string, timestamp long, domain string")


def test_flatten_and_rejects_cover_every_element(spark):
    logs = spark.createDataFrame(
        [
            ("u1", [("https://WWW.Shop.Example:8080/x", 1), ("https://awwwlane.example/", 2),
                    ("http://host_name.example/", 3), ("https://bücher.example/", 4), (None, 5),
                    ("https://ok.example", None), ("ftp://x.example", 6), ("http://guest@www.a.example", 7)]),
            (None, [("https://ok.example", 1)]),
            ("u2", []),
            ("u3", None),
        ],
        LOGS,
    )
    valid = sorted((r["uid"], r["domain"]) for r in flatten_visits(logs).collect())
    assert valid == [("u1", "a.example"), ("u1", "awwwlane.example"), ("u1", "shop.example")]
    reasons = sorted(r["reason"] for r in weblog_rejects(logs).collect())
    assert reasons == ["bad_url"] * 4 + ["no_timestamp", "no_uid"] + ["no_visits"] * 2


def test_bags_keep_repeats_in_order(spark):
    logs = spark.createDataFrame(
        [("u1", "M", [("http://b.example", 1), ("http://a.example", 2), ("http://b.example", 3)]),
         ("u1", "M", [("http://a.example", 4)]), ("u2", None, [("bad", 5)])],
        "uid string, gender_age string, visits array<struct<url:string,timestamp:long>>",
    )
    bags = {(r["uid"], r["gender_age"]): r["domains"] for r in domain_bags(logs, ["uid", "gender_age"]).collect()}
    assert bags == {("u1", "M"): ["a.example", "a.example", "b.example", "b.example"]}


def _bags(spark, rows):
    return spark.createDataFrame(rows, "uid string, gender_age string, domains array<string>")


TRAIN = [("1", "M", ["a", "a"]), ("2", "F", ["b"]), ("3", "X", ["c"]), ("4", "X", ["c", "c"])]


def test_label_order_and_predictions_survive_save_and_load(spark, tmp_path):
    bags = _bags(spark, TRAIN)
    assert [r["gender_age"] for r in clf.label_frequencies(bags).orderBy("label_index").collect()] == ["X", "F", "M"]
    path = str(tmp_path / "model")
    clf.save_model(clf.train(bags), path)
    model = clf.load_model(path)
    unlabelled = spark.createDataFrame(
        [("p", ["a"]), ("q", []), ("r", ["zzz"])], "uid string, domains array<string>"
    )
    got = {r["uid"]: r["gender_age"] for r in clf.predict(model, unlabelled, ["uid"]).collect()}
    assert got == {"p": "M", "q": "X", "r": "X"}


def test_staged_model_scores_without_labels(spark, tmp_path):
    logs = spark.createDataFrame(
        [(u, ga, [(f"http://{d}/", 1) for d in ds]) for u, ga, ds in TRAIN],
        "uid string, gender_age string, visits array<struct<url:string,timestamp:long>>",
    )
    path = str(tmp_path / "staged")
    jobs.staged_pipeline().fit(visit_rows(logs)).write().overwrite().save(path)
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(path)
    assert isinstance(model.stages[0], DomainBagger)
    unlabelled = spark.createDataFrame([("p", [("http://a/", 1)]), ("q", [("http://zzz/", 1)])], LOGS)
    got = {r["uid"]: r["prediction"] for r in model.transform(visit_rows(unlabelled, ("uid",))).collect()}
    assert got == {"p": "M", "q": "X"}
    assert isinstance(DomainClassifier(), DomainClassifier)


def test_training_laws(spark, sf001):
    rows = jobs.train_gender_age_classifier(spark, sf001).collect()
    labels = {r["gender_age"] for r in rows}
    assert all(r["prediction"] in labels for r in rows)
    assert sum(r["prediction"] == r["gender_age"] for r in rows) >= len(rows) / 2


def test_holdout_beats_the_majority_label(spark, data_root):
    folder = f"{data_root}/sf0.1"
    held = jobs.classifier_holdout_accuracy(spark, folder).collect()
    tested = sum(r["test_bags"] for r in held)
    correct = sum(r["correct"] for r in held)
    freq = jobs.label_frequencies(spark, folder).collect()
    majority = max(r["bags"] for r in freq) / sum(r["bags"] for r in freq)
    assert all(r["correct"] <= r["test_bags"] for r in held)
    assert correct / tested > majority


def test_separable_labels_are_learned_exactly(spark):
    # Made-up bags: each label visits its own three domains, with some shared noise.
    rows = []
    for label, own in [("F:18-24", ["f1", "f2", "f3"]), ("M:25-34", ["m1", "m2", "m3"]), ("F:>=55", ["o1", "o2", "o3"])]:
        for i in range(30):
            rows.append((f"{label}-{i:x}", label, [own[i % 3], own[(i + 1) % 3], "shared"]))
    bags = _bags(spark, rows)
    held = clf.holdout_accuracy(bags, test_digits="0123").collect()
    assert sum(r["test_bags"] for r in held) > 0
    assert all(r["correct"] == r["test_bags"] for r in held)


def test_dense_rows_are_made_in_small_pieces():
    batch = pa.RecordBatch.from_pydict({"p": [[1], [], [0, 2]], "n": [[5], [], [7, 8]]})
    parts = [dense_rows(b.column("p"), b.column("n"), 3).tolist() for b in slices([batch], 2)]
    assert parts == [[[0, 5, 0], [0, 0, 0]], [[7, 0, 8]]]
