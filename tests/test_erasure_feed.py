"""Zone replacement, erasure requests and the JSON feed, on rows made up for the tests."""

import collections
import datetime
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from lakeward.operators.quality import RowLossGateError
from lakeward.plans import cleaning, erasure, json_feed, upsert
from lakeward.schema import MART_NAMES
from lakeward.sources import sinks

from .conftest import TEST_SALT, multiset, norm
from .test_quality import DEMO, SCHEMA


def _hashed(user):
    return hashlib.sha256((user + TEST_SALT).encode()).hexdigest()


@pytest.mark.parametrize("failing_step", [1, 2])
def test_failed_exchange_leaves_the_old_zone(spark, tmp_dir, monkeypatch, failing_step):
    zone = f"{tmp_dir}/zone"
    sinks.write_parquet(spark.range(3), zone)
    rename, steps = sinks._rename, []

    def failing(session, old, new):
        steps.append(old)
        if len(steps) == failing_step:
            raise OSError("made-up failure")
        rename(session, old, new)

    monkeypatch.setattr(sinks, "_rename", failing)
    with pytest.raises(OSError, match="made-up failure"):
        sinks.write_parquet(spark.range(9), zone)
    assert spark.read.parquet(zone).count() == 3
    monkeypatch.setattr(sinks, "_rename", rename)
    assert sinks.write_parquet(spark.range(5), zone) == 5
    assert spark.read.parquet(zone).count() == 5
    assert spark.read.parquet(sinks.previous_version(zone)).count() == 3


def test_killed_exchange_is_undone(spark, tmp_dir):
    zone = f"{tmp_dir}/zone"
    sinks.write_parquet(spark.range(4), zone)
    sinks._rename(spark, zone, sinks._beside(zone, "leaving"))
    assert sinks.read_if_present(spark, zone, spark.range(1).schema).count() == 4


def _landed(spark, rows, name="a.csv", day=1):
    typed = spark.createDataFrame(rows, SCHEMA)
    return typed.withColumns({"file_name": F.lit(name), "landed_at": F.lit(datetime.datetime(2012, 11, day))})


def test_erased_reviewers_stay_away(spark, tmp_dir):
    processed, quarantine, curated = (f"{tmp_dir}/{z}" for z in ("processed", "quarantine", "curated"))
    # Id, product, user, name, votes, all votes, score, time, summary, text; only U3 has reviews in 2009 and none elsewhere.
    rows = [(k, "B", user, "n", 0, 0, score, 86400 * 365 * (40 if user != "U3" else 39), "s", "t") for k, user, score in
            [(1, "U1", 5), (2, "U2", 4), (3, "U3", 3), (4, None, 2), (5, "U1", None), (6, "U3", None), (7, "U4", None), (8, None, None)]]
    landed = _landed(spark, rows)
    upsert.merge_by_id(spark, landed, processed, quarantine, TEST_SALT)
    before = {r.Id: r for r in cleaning.read_processed(spark, processed).collect()}
    requests = spark.createDataFrame([("U1",), ("U3",), ("U3",), ("u2",), (None,)], "UserId string")
    receipts = erasure.erase_reviewers(requests, processed, quarantine, curated, TEST_SALT)
    assert {tuple(r) for r in receipts.collect()} == {(_hashed("U1"), 1, 1), (_hashed("U3"), 1, 1), (_hashed("u2"), 0, 0)}

    def check():
        assert {r.Id: r for r in cleaning.read_processed(spark, processed).collect()} == {k: before[k] for k in (2, 4)}
        rejects = spark.read.parquet(sinks.quarantine_folder(quarantine))
        assert sorted(r.Id for r in rejects.collect()) == [7, 8]

    check()
    assert spark.read.parquet(f"{curated}/{MART_NAMES[0]}").agg(F.sum("TotalReviews")).first()[0] == 2
    for path in (processed, sinks.quarantine_folder(quarantine)):
        assert spark.read.parquet(sinks.previous_version(path)).count() == 0
    upsert.merge_by_id(spark, landed.withColumn("landed_at", F.lit(datetime.datetime(2012, 12, 1))), processed, quarantine, TEST_SALT)
    check()
    cleaning.run_cleaning(landed, processed, quarantine, TEST_SALT)
    check()


LINES = [
    ('{"Id": 1, "Score": "5", "Time": "2011-05-27T00:00:00Z", "UserId": "U", "Text": "caf\\u00e9", "meta": {"tags": [1]}}', (1, 5, 1306454400, "café")),
    ('{"Id": "+2", "Score": 4, "Time": 5, "Text": "café"}', (2, 4, 5, "café")),
    ('{"Id": 3, "Score": 3, "Time": " 5 ", "HelpfulnessNumerator": 99999999999}', (3, 3, None, None)),
    (' {"Id": 4, "Score": 2, "Time": "2011-13-27T00:00:00Z", "Text": null} \r', (4, 2, None, None)),
    ('{"Id": 5, "Score": 5.0}', (5, None, None, None)),
    ('{"Id": 6, "Score": true}', (6, None, None, None)),
    ('{"Score": 1}', (None, 1, None, None)),
    *[(line, (None,) * 4) for line in (
        '{"Id": 7, "Score": 1', '{"Id": 8, "Score": 1} x', '{"Id": 9, "Score": 1}{}', '{"Id": 9, "Score": 1},{}', '[{"Id": 9, "Score": 1}]',
        "null", "5", "{'Id': 9, 'Score': 1}",
    )],
]


def test_feed_lines_are_read_whatever_their_types(spark):
    lines = spark.createDataFrame([(t, k) for k, (t, _) in enumerate([*LINES, ("", None), (" \t", None)])], "line string, line_no int")
    found = {r.line_no: (r.Id, r.Score, r.Time, r.Text) for r in json_feed.parse_feed(lines).collect()}
    assert found == {k: expected for k, (_, expected) in enumerate(LINES)}


def test_feed_to_the_zone(spark, tmp_dir):
    lines = spark.createDataFrame([(t, k) for k, (t, _) in enumerate(LINES)], "line string, line_no int")
    paths = f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT
    with pytest.raises(RowLossGateError):
        json_feed.ingest_feed(lines, *paths)
    assert not sinks.folder_exists(spark, paths[0])
    assert json_feed.ingest_feed(lines.unionByName(lines), *paths, min_retained=0.2) == 4
    zone = {r.Id: r for r in cleaning.read_processed(spark, paths[0]).collect()}
    assert sorted(zone) == [1, 2, 3, 4] and zone[1].UserId == _hashed("U") and zone[1].ReviewYear == 2011
    kept = spark.read.parquet(sinks.quarantine_folder(paths[1], json_feed.FEED_RULE)).collect()
    assert multiset(kept) == collections.Counter({(norm(t), k): 2 for k, (t, _) in enumerate(LINES) if k > 3})


def test_feed_matches_python(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/review_json.parquet")
    json_feed.ingest_feed(lines, f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    ids = set()
    for (line,) in lines.select("line").collect():
        try:
            row = json.loads(line)
        except ValueError:
            continue
        score = row.get("Score")
        if row.get("Id") is not None and score is not None and str(score).lstrip("+-").isdigit():
            ids.add(int(row["Id"]))
    assert {r.Id for r in cleaning.read_processed(spark, f"{tmp_dir}/p").collect()} == ids


def test_quarantine_query_without_rejects_writes_nothing(spark, tmp_dir):
    from lakeward.plans import table_jobs

    spark.createDataFrame([r for r in DEMO if None not in (r[0], r[6])], SCHEMA).write.parquet(f"{tmp_dir}/reviews.parquet")
    assert table_jobs.quarantine_sink(spark, tmp_dir).count() == 0
