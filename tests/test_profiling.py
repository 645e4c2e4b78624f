import json

import pytest

from lakeward.operators import profiling
from lakeward.operators.sampling import sample_rows
from lakeward.sources.readers import UnsupportedFormatError, scan_by_format

from .conftest import multiset, reference


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "op,sql",
    [
        ("profile_duplicate_keys", profiling.DUPLICATE_KEYS_SQL),
        ("profile_histogram", profiling.HISTOGRAM_SQL),
        ("profile_time_range", profiling.TIME_RANGE_SQL),
    ],
)
def test_profile_parts_match_reference_sql(spark, request, folder, op, sql):
    path = request.getfixturevalue(folder)
    out = getattr(profiling, op)(spark.read.parquet(f"{path}/reviews.parquet")).collect()
    assert multiset(out) == multiset(reference(path, sql))


def test_duplicate_keys_example(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "Id bigint")
    assert profiling.profile_duplicate_keys(df).first().duplicate_id_count == 2


def test_missing_columns(spark):
    df = spark.createDataFrame([("a",)], "other string")
    assert profiling.profile_duplicate_keys(df).first().duplicate_id_count is None
    assert profiling.profile_histogram(df).count() == 0
    assert profiling.profile_time_range(df).count() == 0
    report = profiling.profile_dataset(df, "mem", "parquet").first()
    assert report.duplicate_id_count is None and report.time_range is None
    assert report.score_distribution == {}
    doc = json.loads(profiling.profile_json(profiling.profile_dataset(df, "mem", "parquet")).first().profile_json)
    assert doc["duplicate_id_count"] is None and doc["time_range"] is None and doc["score_distribution"] == {}


def test_text_columns_cast_leniently(spark):
    df = spark.createDataFrame([("4", "0"), ("4.0", "x"), ("abc", "4102444800"), (None, None)], "Score string, Time string")
    hist = {r.Score: r["count"] for r in profiling.profile_histogram(df).collect()}
    assert hist == {4: 2}
    tr = profiling.profile_time_range(df).first()
    assert (tr.min_epoch, tr.max_epoch, tr.min_date, tr.max_date) == (0, 4102444800, "1970-01-01T00:00:00", "2100-01-01T00:00:00")


def test_pii_columns(spark, sf001):
    df = spark.read.parquet(f"{sf001}/reviews.parquet")
    assert [tuple(r) for r in profiling.profile_pii_columns(df).collect()] == [("UserId", 3), ("ProfileName", 4)]
    df2 = spark.createDataFrame([(1, "a", "b")], "Id int, Email_Address string, PHONE string")
    assert profiling.pii_column_names(df2) == ["Email_Address", "PHONE"]


def test_profile_dataset_one_row_and_json(spark, sf001, tmp_dir):
    path = f"{sf001}/reviews.parquet"
    df = scan_by_format(spark, path, "parquet")
    report = profiling.profile_dataset(df, path, "parquet")
    r = report.first()
    assert r.row_count == df.count() and r.column_count == 10
    assert [s.name for s in r.schema] == df.columns
    assert r.null_counts["Id"] == df.filter("Id IS NULL").count()
    assert sum(r.score_distribution.values()) == df.filter("Score IS NOT NULL").count()
    assert r.candidate_pii_columns == ["UserId", "ProfileName"]
    written = profiling.write_profile(report, f"{tmp_dir}/profile").first()
    text = "".join(x.value for x in spark.read.text(f"{tmp_dir}/profile").collect())
    doc = json.loads(text)
    assert doc["row_count"] == r.row_count and doc["format"] == "parquet"
    assert doc["profiled_at_utc"] == written.profiled_at_utc
    assert written.asDict(True) == {**r.asDict(True), "profiled_at_utc": written.profiled_at_utc}


@pytest.mark.parametrize("fmt", ["xml", "CSV", "Parquet", ""])
def test_unsupported_formats_fail_before_reading(spark, fmt):
    with pytest.raises(UnsupportedFormatError):
        scan_by_format(spark, "/nonexistent/path", fmt)


def test_sample_is_repeatable_and_a_sub_multiset(spark, sf01):
    df = spark.read.parquet(f"{sf01}/reviews.parquet")
    a = sample_rows(df, 0.01, seed=5).collect()
    b = sample_rows(df, 0.01, seed=5).collect()
    assert multiset(a) == multiset(b)
    n = df.count()
    assert abs(len(a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5
    whole = multiset(df.collect())
    assert not (multiset(a) - whole)
