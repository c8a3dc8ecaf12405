"""Streaming jobs fed one file per micro-batch: updates, late data and restarts."""

from __future__ import annotations

import json

from visitlens.operators import classifier as clf
from visitlens.sources import schemas
from visitlens.streaming import shop as shop_stream
from visitlens.streaming import weblogs as web_stream
from visitlens.streaming.io import (
    CAUGHT_UP,
    batch_folders,
    file_stream,
    latest_rows,
    read_batches,
    run_until_caught_up,
    start,
)

FAST = {"processingTime": "100 milliseconds"}
HOUR = 3_600_000


def _write_messages(folder, name, events, first_offset):
    lines = []
    for i, (etype, price, uid, ms) in enumerate(events):
        value = json.dumps({"event_type": etype, "category": "c", "item_id": "i",
                            "item_price": price, "uid": uid, "timestamp": ms})
        lines.append(json.dumps({"kafka_partition": 0, "kafka_offset": first_offset + i, "value": value}))
    (folder / name).write_text("\n".join(lines) + "\n")


def test_hourly_sales_updates_late_data_and_restart(spark, tmp_path):
    src = tmp_path / "topic"
    src.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    hourly = shop_stream.hourly_sales(file_stream(spark, str(src), schemas.MESSAGE, "json", max_files_per_trigger=1))

    def begin():
        return start(hourly, cp, "update", foreach_batch=batch_folders(out), trigger=FAST)

    q = begin()
    _write_messages(src, "1.json", [("buy", 100, "a", 10 * HOUR), ("view", 5, "a", 10 * HOUR + HOUR // 2),
                                    ("buy", 50, None, 11 * HOUR - 1), ("view", 5, "b", 11 * HOUR)], 0)
    q.processAllAvailable()
    _write_messages(src, "2.json", [("buy", 30, "b", 10 * HOUR + HOUR // 4)], 4)
    q.processAllAvailable()
    q.stop()
    q = begin()
    _write_messages(src, "3.json", [("view", 5, "a", 14 * HOUR)], 5)
    q.processAllAvailable()
    _write_messages(src, "4.json", [("buy", 999, "a", 10 * HOUR + 3 * HOUR // 4)], 6)
    q.processAllAvailable()
    q.stop()

    batches = read_batches(spark, out, hourly.schema)
    by_batch = {}
    for r in batches.collect():
        by_batch.setdefault(r["batch_id"], []).append((r["start_ts"], r["revenue"], r["visitors"], r["purchases"], r["aov"]))
    emitted = [sorted(v) for k, v in sorted(by_batch.items()) if v]
    assert emitted == [
        [(36000, 150, 2, 2, 75.0), (39600, None, 1, 0, None)],
        [(36000, 180, 3, 3, 60.0)],
        [(50400, None, 1, 0, None)],
    ]
    final = {r["start_ts"]: r["revenue"] for r in latest_rows(batches, ["start_ts", "end_ts"]).collect()}
    assert final == {36000: 180, 39600: None, 50400: None}


def test_routing_stream_resumes_without_repeats(spark, tmp_path):
    src = tmp_path / "topic"
    src.mkdir()
    prefix, cp = str(tmp_path / "routes"), str(tmp_path / "cp")
    _write_messages(src, "1.json", [("view", 1, "a", 0), ("buy", 2, "b", 1), ("click", 3, "c", 2)], 0)

    def run():
        stream = file_stream(spark, str(src), schemas.MESSAGE, "json")
        for q in shop_stream.start_routing(stream, prefix, cp, trigger=CAUGHT_UP):
            run_until_caught_up(q)

    run()
    _write_messages(src, "2.json", [("view", 4, "a", 86_400_000), ("view", 4, "a", 86_400_000)], 3)
    run()
    run()
    from visitlens.operators.shop import read_routes

    routed = sorted((r["event_type"], r["item_price"], r["date"]) for r in read_routes(spark, prefix).collect())
    assert routed == [("buy", 2, "19700101"), ("view", 1, "19700101"), ("view", 4, "19700102"), ("view", 4, "19700102")]


def _logs_file(folder, name, rows):
    lines = [json.dumps({"uid": u, "visits": [{"url": f"http://{d}/", "timestamp": 1} for d in ds]}) for u, ds in rows]
    (folder / name).write_text("\n".join(lines) + "\n")


def _model(spark):
    bags = spark.createDataFrame(
        [("1", "M", ["a", "a"]), ("2", "F", ["b"]), ("3", "X", ["c"]), ("4", "X", ["c", "c"])],
        "uid string, gender_age string, domains array<string>",
    )
    return clf.train(bags)


def test_running_scores_follow_the_growing_bag(spark, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    model = _model(spark)
    stream = file_stream(spark, str(src), schemas.WEBLOGS, "json", max_files_per_trigger=1)
    scored = web_stream.score_running_bags(model, stream)
    q = start(scored, cp, "update", foreach_batch=batch_folders(out), trigger=FAST)
    _logs_file(src, "1.json", [("u", ["a"])])
    q.processAllAvailable()
    _logs_file(src, "2.json", [("u", ["b", "b", "b"])])
    q.processAllAvailable()
    q.stop()
    rows = read_batches(spark, out, scored.schema).orderBy("batch_id").collect()
    assert [r["gender_age"] for r in rows] == ["M", "F"]
    bag = spark.createDataFrame([("u", ["a", "b", "b", "b"])], "uid string, domains array<string>")
    assert clf.predict(model, bag, ["uid"]).first()["gender_age"] == "F"


def test_stateless_scores_equal_batch_scores(spark, tmp_path):
    src = tmp_path / "logs"
    src.mkdir()
    _logs_file(src, "1.json", [("u", ["a"]), ("v", ["b", "c", "c"]), ("w", [])])
    model = _model(spark)
    stream = file_stream(spark, str(src), schemas.WEBLOGS, "json")
    out = str(tmp_path / "out")
    q = start(web_stream.score_each_message(model, stream), str(tmp_path / "cp"), "append",
              sink_format="parquet", path=out, trigger=CAUGHT_UP)
    run_until_caught_up(q)
    streamed = {r["uid"]: r["gender_age"] for r in spark.read.parquet(out).collect()}
    batch = spark.read.schema(schemas.WEBLOGS).json(str(src))
    direct = {r["uid"]: r["gender_age"] for r in web_stream.score_each_message(model, batch).collect()}
    assert streamed == direct and set(streamed) == {"u", "v", "w"}


def test_staged_model_scores_a_stream_like_a_batch(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from visitlens.operators.stages import visit_rows
    from visitlens.plans.classifier import staged_pipeline

    train = spark.createDataFrame(
        [(u, ga, [(f"http://{d}/", 1) for d in ds])
         for u, ga, ds in [("1", "M", ["a", "a"]), ("2", "F", ["b"]), ("3", "X", ["c"]), ("4", "X", ["c", "c"])]],
        "uid string, gender_age string, visits array<struct<url:string,timestamp:long>>",
    )
    path = str(tmp_path / "staged")
    staged_pipeline().fit(visit_rows(train)).write().overwrite().save(path)
    model = PipelineModel.load(path)

    src = tmp_path / "logs"
    src.mkdir()
    _logs_file(src, "1.json", [("p", ["a"]), ("q", ["b", "b"]), ("r", ["zzz"])])
    stream = file_stream(spark, str(src), schemas.WEBLOGS, "json")
    scored = model.transform(visit_rows(stream, ("uid",)))
    out = str(tmp_path / "out")
    run_until_caught_up(start(scored, str(tmp_path / "cp"), "update", foreach_batch=batch_folders(out), trigger=CAUGHT_UP))
    streamed = {r["uid"]: r["prediction"] for r in latest_rows(read_batches(spark, out, scored.schema), ["uid"]).collect()}
    batch = spark.read.schema(schemas.WEBLOGS).json(str(src))
    direct = {r["uid"]: r["prediction"] for r in model.transform(visit_rows(batch, ("uid",))).collect()}
    assert streamed == direct == {"p": "M", "q": "F", "r": "X"}
