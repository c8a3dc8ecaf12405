"""Parsers on input that is nearly right; all of it is made up for the tests."""

import pytest

from visitlens.functions import form_decode, web_domain
from visitlens.functions.clock import day_key, event_time
from visitlens.sources import read_tsv, write_tsv_report
from visitlens.sources.files import read_click_log
from visitlens.sources.messages import decode_messages


@pytest.mark.parametrize(
    ("value", "uid"),
    [
        ('{"uid":"a"}', "a"), (' {"uid":"a"} ', "a"), ('{"uid":"a"} junk }', None), ('{"uid":"a"}{"uid":"b"}', None), ('{"uid":"a"},{}', None),
        ('{"uid":"a","x":1,"x":2}', "a"), ('["uid"]', None), ('{"uid":"a"},"end"', None), (None, None), ("", None), ('{"uid":"a"', None),
    ],
)
def test_only_one_whole_object_is_a_message(spark, value, uid):
    rows = spark.createDataFrame([(0, 1, value)], "kafka_partition int, kafka_offset long, value string")
    assert decode_messages(rows).first()["uid"] == uid


def test_escapes_and_domains(spark):
    urls = {"%+1": None, "%zz": None, "%4": None, "%FF": None, "%FF%EF%BF%BD": None, "%EF%BF%BD": "�", "a+b%21": "a b!"}
    rows = spark.createDataFrame(list(urls.items()), "raw string, wanted string")
    assert all(r[0] == r[1] for r in rows.select("wanted", form_decode("raw")).collect())
    hosts = spark.createDataFrame([("http://a.example\n",), ("http://www.a.example/",)], "url string")
    assert [r[0] for r in hosts.select(web_domain("url")).collect()] == [None, "a.example"]


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(1_772_409_647_378_000_000,), (2**63 - 1,)], "ms long")
    assert all(r == (None, None) for r in rows.select(event_time("ms"), day_key("ms")).collect())


def test_report_comes_back_unchanged(spark, tmp_path):
    names = [" lead.example", "", "a\tb", "line\nbreak\r", 'quo"te', "back\\nslash\\", "last "]
    table = spark.createDataFrame([(n, i / 7) for i, n in enumerate(names)], "domain string, score double").coalesce(1)
    write_tsv_report(table, f"{tmp_path}/report")
    assert read_tsv(spark, f"{tmp_path}/report", table.schema, escaped=True).collect() == table.collect()


def test_missing_and_empty_fields_differ(spark, tmp_path):
    (tmp_path / "log").write_text('1\t2.5\t\n\t2.5\n3\t2.5\t"x"\tmore\n')
    assert [tuple(r) for r in read_click_log(spark, f"{tmp_path}/log").collect()] == [("1", "2.5", ""), ("", "2.5", None), ("3", "2.5", '"x"')]
