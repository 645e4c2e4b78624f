"""The repeatable landing copy, and restated yearly figures."""

import collections
import datetime

import pyarrow.parquet as pq
import pytest

from lakeward.plans import history, raw_zone
from lakeward.sources import landing, readers, sinks

from .conftest import TEST_SALT, multiset
from .files import HEADER, write_from_records, write_landed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_per_file_add_up_to_the_record_level_copy(spark, request, folder, tmp_dir):
    path = request.getfixturevalue(folder)
    records = spark.read.parquet(f"{path}/review_files.parquet")
    root = write_from_records(f"{tmp_dir}/landed", pq.read_table(f"{path}/review_files.parquet").to_pandas())
    report = raw_zone.land_raw_zone(spark, root, f"{tmp_dir}/raw", f"{tmp_dir}/log").collect()
    read = collections.Counter(r.file_name for r in landing.data_records(records).select("file_name").collect())
    skipped = collections.Counter(r.file_name for r in landing.skip_log(records).collect())
    names = {r.file_name for r in records.select("file_name").distinct().collect()}
    assert {tuple(r) for r in report} == {(f, read[f], read[f] - skipped[f], skipped[f]) for f in names}
    assert len(report) == len(names)
    assert sinks.read_landing_text(spark, f"{tmp_dir}/raw").count() == sum(r.rows_copied for r in report)
    assert raw_zone.skipped_records(spark, f"{tmp_dir}/raw", f"{tmp_dir}/log").count() == sum(skipped.values())


def test_reruns_copy_only_new_files_and_failed_runs_leave_nothing(spark, tmp_dir, monkeypatch):
    # Made-up landed files; the second record of the first one lacks fields.
    files = {"a [1].csv": ("2012-11-01", [HEADER, "1,B,U,N,0,0,5,0,s,t", "2,B,U"]), "b/x.csv": ("2012-11-01", [HEADER])}
    root = write_landed(f"{tmp_dir}/landed", files)
    zone = (f"{tmp_dir}/raw", f"{tmp_dir}/log")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(raw_zone, "publish_folder", fail)
        with pytest.raises(OSError):
            raw_zone.land_raw_zone(spark, root, *zone)
    assert raw_zone.landed_files(spark, zone[0]).count() == 0
    first = multiset(raw_zone.land_raw_zone(spark, root, *zone).collect())
    assert first == multiset([("a [1].csv", 2, 1, 1), ("b/x.csv", 0, 0, 0)])
    assert multiset(raw_zone.land_raw_zone(spark, root, *zone).collect()) == first
    write_landed(root, {"c.csv": ("2012-11-02", [HEADER, "3,B,U,N,0,0,5,0,s,t"]), "empty.csv": ("2012-11-02", [])})
    assert raw_zone.land_raw_zone(spark, root, *zone).count() == 3  # Spark passes over files of no bytes
    assert sorted(r.Id for r in sinks.read_landing_text(spark, zone[0]).collect()) == ["1", "3"]
    assert [tuple(r) for r in raw_zone.skipped_records(spark, *zone).collect()] == [("a [1].csv", "2,B,U")]


def _figures_by_day(versions, day):
    """Brute force: each year's reviews and mean score over the versions current at the end of a UTC day."""
    years = {}
    for v in versions:
        if v.came <= day and (v.went is None or v.went > day):
            years.setdefault(v.ReviewYear, []).append(v.Score)
    return {y: (len(s), sum(s) / len(s)) for y, s in years.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restatements_equal_figures_day_by_day(spark, request, folder, tmp_dir):
    path = request.getfixturevalue(folder)
    root = write_from_records(f"{tmp_dir}/landed", pq.read_table(f"{path}/review_files.parquet").to_pandas())
    sinks.write_parquet(history.review_versions(readers.read_landed_csv(spark, root, file_info=True), TEST_SALT), f"{tmp_dir}/v")
    versions = spark.read.parquet(f"{tmp_dir}/v")
    dated = versions.selectExpr(
        "ReviewYear", "Score", "date_from_unix_date(int(floor(unix_timestamp(valid_from) / 86400))) AS came",
        "date_from_unix_date(int(floor(unix_timestamp(valid_to) / 86400))) AS went",
    ).collect()
    before, want = {}, []
    for day in sorted({v.came for v in dated}):
        now = _figures_by_day(dated, day)
        for year in now.keys() | before.keys():
            (n, mean), (old_n, old_mean) = now.get(year, (0, None)), before.get(year, (0, None))
            if (n, mean and round(mean, 6)) != (old_n, old_mean and round(old_mean, 6)):
                want.append((day, year, n, mean, old_n, old_mean))
        before = now
    got = {tuple(r)[:2]: tuple(r)[2:] for r in history.trend_restatements(versions).collect()}
    # A mean that changes by less than it is rounded to is no change.
    want = {w[:2]: w[2:] for w in want if w[:2] in got or w[2] != w[4] or abs((w[3] or 0) - (w[5] or 0)) > 0.01}
    assert got.keys() == want.keys() and got
    for key, row in got.items():
        assert row[0] == want[key][0] and row[2] == want[key][2]
        assert row[1] == pytest.approx(want[key][1], abs=0.0051) and row[3] == pytest.approx(want[key][3], abs=0.0051)


def test_a_review_that_changes_its_year_leaves_the_old_one(spark, tmp_dir):
    # Made-up landed files: a review of 1970 is sent again a day later, with a time in 1971, and then resent unchanged.
    old, new = "1,B,U,N,0,0,5,0,s,t", "1,B,U,N,0,0,4,40000000,s,t"
    files = {"a.csv": ("2012-11-01T10:00", [HEADER, old]), "b.csv": ("2012-11-02T10:00", [HEADER, new]), "c.csv": ("2012-11-03T10:00", [HEADER, new])}
    typed = readers.read_landed_csv(spark, write_landed(tmp_dir, files), file_info=True)
    rows = multiset(history.trend_restatements(history.review_versions(typed, TEST_SALT)).collect())
    first, second = datetime.date(2012, 11, 1), datetime.date(2012, 11, 2)
    assert rows == multiset([(first, 1970, 1, 5.0, 0, None), (second, 1970, 0, None, 1, 5.0), (second, 1971, 1, 4.0, 0, None)])
