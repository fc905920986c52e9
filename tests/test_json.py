"""JSON validity, canonical comparison and integer reading."""

from pyspark.sql import functions as F

from currant.functions import jsontext as J


def test_validity(spark):
    cases = {
        '[1, 2]': True, ' {"a": 1} \n': True, '"text"': True, "12": True, "null": True, "true": True,
        '[1, 2': False, '{"a": 1': False, '[1, 2] x': False, "[01]": False, "NaN": False,
        "{'a': 1}": False, "": False, "<html>502</html>": False, "[1,]": False,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.ok for r in df.select("s", J.is_valid_json("s").alias("ok")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_canonical_text_ignores_key_order_spacing_and_escapes(spark):
    texts = ['{"b": 1, "a": "П"}', '{"a":"\\u041f","b":1}', ' { "a" : "П" , "b" : 1 } ']
    df = spark.createDataFrame([(t,) for t in texts] + [('{"a": "П", "b": "1"}',)], "s string")
    keys = [r[0] for r in df.select(J.canonical(J.parsed("s"))).collect()]
    assert len(set(keys[:3])) == 1
    assert keys[3] != keys[0]  # a quoted number is a different value


def test_integers_quoted_or_not(spark):
    df = spark.createDataFrame([('{"id": 12}',), ('{"id": "12"}',), ('{"id": 12.5}',), ('{"id": "x"}',),
                                ('{"id": null}',), ('{}',)], "s string")
    got = [r[0] for r in df.select(J.as_integer(F.from_json("s", "struct<id:string>")["id"])).collect()]
    assert got == [12, 12, None, None, None, None]


def test_only_one_complete_value_is_valid(spark):
    # Made-up damaged texts: two values, stray brackets, nothing, a cut; and a repeated key, which is valid.
    bad = ["[1] [2]", '{"a":1}{"b":2}', '{"a":1}}', "", "1,2", "1]", "[1"]
    df = spark.createDataFrame([(t,) for t in [*bad, '{"a":1,"a":2}']], "s string")
    assert [r.ok for r in df.select(J.is_valid_json("s").alias("ok")).collect()] == [False] * len(bad) + [True]


def test_integers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "s string")
    assert [r.i for r in df.select(J.as_integer("s").alias("i")).collect()] == [None, 12]


def test_assessment_limits_keep_all_digits(spark):
    from datetime import datetime
    from decimal import Decimal
    from currant.plans.staging import assessment_records
    pages = spark.createDataFrame([(datetime(2024, 1, 1), 1, '{"results":[{"id":1,"min":12345678901234567.125,"max":"2.5"}]}')], "fetch_ts timestamp_ntz, page int, body string")
    row = assessment_records(pages).first()
    assert (row.min, row.max) == (Decimal("12345678901234567.125"), Decimal("2.5"))
