"""Message parsing edge cases and the CSV export/load round trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.messages import parse_messages
from cohortlab.sources.csv import MissingColumn, export_csv, read_csv
from cohortlab.sources.schemas import EXTRACT, EXTRACT_OPTIONAL, FEEDBACK_MESSAGES


def _messages(spark, texts):
    rows = [(i, 0, i, None, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FEEDBACK_MESSAGES)


def test_profile_score_and_date_rules(spark):
    # Made-up survey messages covering each typing rule.
    texts = [
        '{"profileId": 7, "feedback": {"score": 5.5}, "submittedDate": "2024-10-14T09:31:22.123Z"}',
        '{"profileId": "0012", "feedback": {"score": "6"}, "submittedDate": "2024-10-14 09:31:22"}',
        '{"profileId": 10.5, "feedback": {"score": null}, "submittedDate": "2024-10-14T09:31:22.123456"}',
        '{"profileId": " 7", "feedback": {"score": -2.5}, "submittedDate": "14/10/2024"}',
        '{"profileId": 8.0, "submittedDate": ""}',
        '{"survey": "x", "profileId": 9',
        '[1, 2]',
    ]
    got = {r["message_id"]: r for r in parse_messages(_messages(spark, texts)).collect()}
    assert (got[0]["profile_id"], got[0]["ces_score"]) == (7, 6)
    assert str(got[0]["submitted_ts"]) == "2024-10-14 09:31:22.123000"
    assert (got[1]["profile_id"], got[1]["ces_score"]) == (12, None)
    assert (got[2]["profile_id"], got[2]["ces_score"]) == (None, None)
    assert str(got[2]["submitted_ts"]) == "2024-10-14 09:31:22.123456"
    assert (got[3]["profile_id"], got[3]["ces_score"], got[3]["submitted_ts"]) == (None, -3, None)
    assert (got[4]["profile_id"], got[4]["submitted_ts"]) == (8, None)
    assert not got[5]["is_object"] and not got[6]["is_object"]


def test_only_a_single_object_is_a_message(spark):
    # Made-up texts that go on after the object, one of them with what looks like the end of an array.
    bad = ['{"profileId":3},"#end"] junk', '{"profileId":3},"x"]', '{"profileId":3} {}', '{"profileId":3},{"profileId":4}', '{"profileId":3}]', ""]
    good = ['{"profileId":3}', ' {"profileId":3, "profileId":3} \n', '{"profileId":3,"x":"#end\\"]"}']
    got = {r["message"]: r["profile_id"] for r in parse_messages(_messages(spark, bad + good)).collect() if r["is_object"]}
    assert got == dict.fromkeys(good, 3)


def test_comment_keeps_spaces_and_drops_quotes(spark):
    # Made-up comment text with quotes, commas, a line break and edge spaces.
    text = '{"profileId": 1, "feedback": {"comment": "  say \\"hi\\", then\\nleave  "}}'
    r = parse_messages(_messages(spark, [text])).first()
    assert r["ces_comment"] == "  say hi, then\nleave  "


def _extract_rows():
    import datetime as dt
    import decimal

    ts = dt.datetime(2024, 10, 5, 9, 0, 0, 123456)
    base = (1, 1, 5, None, dt.date(2024, 10, 10), "WEB", ts, 2, ts, ts, 1, 3)
    comments = ["  edge spaces  ", 'a, "quoted"\nline', "", None, "N/A", "None", "null", "emoji \U0001f600 ünï"]
    rows = []
    for i, c in enumerate(comments):
        rows.append((i + 1,) + base[1:3] + (c,) + base[4:] + (100 + i, dt.date(2024, 10, 11), decimal.Decimal("12.50")))
    rows.append((99,) + base[1:] + (None, None, None))
    return rows


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(_extract_rows(), EXTRACT)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "extract.csv")
    export_csv(df.orderBy("profile_id"), path)
    back = read_csv(spark, path, EXTRACT, EXTRACT_OPTIONAL)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_csv_missing_columns(spark):
    df = spark.createDataFrame(_extract_rows(), EXTRACT)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    without_optional = os.path.join(folder, "a.csv")
    export_csv(df.drop("pre_verif_txn_count"), without_optional)
    back = read_csv(spark, without_optional, EXTRACT, EXTRACT_OPTIONAL)
    assert back.filter(F.col("pre_verif_txn_count").isNotNull()).count() == 0
    assert back.count() == df.count()
    without_required = os.path.join(folder, "b.csv")
    export_csv(df.drop("survey_date"), without_required)
    with pytest.raises(MissingColumn, match="survey_date"):
        read_csv(spark, without_required, EXTRACT, EXTRACT_OPTIONAL)


def test_only_whole_json_objects_count(spark):
    """Made-up messages around the edges of what is one valid JSON object."""
    cases = {
        '\n\t{"profileId": 3}': 3,
        '{"profileId": 3} \n': 3,
        '{"profileId": 2, "profileId": 3}': 3,
        '{"profileId": 3} trailing': None,
        '{"profileId": 3}, "#end"': None,
        '{"profileId": 3}{}': None,
        '[{"profileId": 3}]': None,
        '"text"': None,
        "": None,
    }
    found = {r.message_id: (r.is_object, r.profile_id) for r in parse_messages(_messages(spark, cases)).collect()}
    assert found == {i: (want is not None, want) for i, want in enumerate(cases.values())}


def test_line_break_ends_no_date(spark):
    text = '{"submittedDate": "2024-10-14 09:31:22\\n"}'
    assert parse_messages(_messages(spark, [text])).first().submitted_ts is None
