import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeward.operators.marts import yearly_review_trends
from lakeward.plans import cleaning, landed, upsert
from lakeward.sources import readers

from .conftest import TEST_SALT, multiset
from .files import HEADER, write_from_records, write_landed

# Made-up landed files: a first export, a resend of it, a later export with a
# late review and a repeated Id, and an updates file with one more vote.
FIRST = [HEADER, "1,B1,U1,N1,1,2,5,1325376000,s1,t1", "2,B2,U2,N2,0,0,4,1293840000,s2,t2", "3,B3,U3,N3,0,1,,1293840000,s3,t3"]
LATER = [HEADER, "4,B4,U1,N1,0,0,2,946684800,s4,t4", "1,B1,U1,N1,1,2,5,1325376000,s1,t1", ",B5,U5,N5,0,0,3,0,s5,t5"]
UPDATES = [HEADER, "2,B2,U2,N2,0,1,4,1293840000,s2,t2"]
FILES = {
    "landing/reviews/2012-11/2012-11-01/export_1.csv": ("2012-11-01T00:00:00", FIRST),
    "landing/reviews/2012-11/2012-11-05/export_1_resend.csv": ("2012-11-05T00:00:00", FIRST),
    "landing/reviews/2012-12/2012-12-01/export_2.csv": ("2012-12-01T00:00:00", LATER),
    "landing/reviews/updates/update_1.csv": ("2013-01-01T00:00:00", UPDATES),
}


def _typed(spark, root):
    return readers.read_landed_csv(spark, root, file_info=True)


def test_merge_latest_file_wins_and_reapply_changes_nothing(spark, tmp_dir):
    root = write_landed(f"{tmp_dir}/landed", FILES)
    zone, q = f"{tmp_dir}/processed", f"{tmp_dir}/quarantine"
    typed = _typed(spark, root)
    upsert.merge_by_id(spark, typed.filter(~F.col("file_name").contains("update")), zone, q, TEST_SALT)
    before = {r.Id: r for r in cleaning.read_processed(spark, zone).collect()}
    assert sorted(before) == [1, 2, 4] and before[2].HelpfulnessDenominator == 0
    upsert.merge_by_id(spark, typed, zone, q, TEST_SALT)
    after = {r.Id: r for r in cleaning.read_processed(spark, zone).collect()}
    assert sorted(after) == [1, 2, 4] and after[2].HelpfulnessDenominator == 1
    snapshot = multiset(cleaning.read_processed(spark, zone).collect())
    first_only = typed.filter(F.col("file_name").endswith("export_1.csv"))
    upsert.merge_by_id(spark, first_only, zone, q, TEST_SALT)
    assert multiset(cleaning.read_processed(spark, zone).collect()) == snapshot
    rejected = spark.read.parquet(f"{q}/rule=schema_violation")
    assert sorted(r.ProductId for r in rejected.collect()) == ["B3", "B3", "B5"]


def test_merge_of_all_files_equals_latest_copy_per_id(spark, sf001, tmp_dir):
    pdf = pq.read_table(f"{sf001}/review_files.parquet").to_pandas()
    root = write_from_records(f"{tmp_dir}/landed", pdf)
    typed = _typed(spark, root)
    upsert.merge_by_id(spark, typed, f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
    got = cleaning.read_processed(spark, f"{tmp_dir}/z")
    valid = typed.filter("Id IS NOT NULL AND Score IS NOT NULL")
    assert got.count() == valid.select("Id").distinct().count()
    latest = valid.groupBy("Id").agg(F.max("landed_at").alias("t"))
    want = valid.join(latest, "Id").filter(F.col("landed_at") == F.col("t")).groupBy("Id").agg(
        F.min("HelpfulnessDenominator").alias("d")
    )
    mismatched = got.join(want, "Id").filter(~F.col("HelpfulnessDenominator").eqNullSafe(F.col("d")))
    assert mismatched.count() == 0


def test_merge_empties_the_year_that_an_id_leaves(spark, tmp_dir):
    moved = {
        "a.csv": ("2012-11-01T00:00:00", [HEADER, "1,B1,U1,N1,1,2,5,946684800,s1,t1"]),
        "b.csv": ("2012-12-01T00:00:00", [HEADER, "1,B1,U1,N1,1,2,5,1325376000,s1,t1"]),
    }
    typed = _typed(spark, write_landed(f"{tmp_dir}/landed", moved))
    for name in ("a.csv", "b.csv"):
        upsert.merge_by_id(spark, typed.filter(F.col("file_name") == name), f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
    assert [(r.Id, r.ReviewYear) for r in cleaning.read_processed(spark, f"{tmp_dir}/z").collect()] == [(1, 2012)]


def test_older_file_merged_after_a_clean_changes_nothing(spark, tmp_dir):
    root = write_landed(f"{tmp_dir}/landed", {n: FILES[n] for n in FILES if "update" in n})
    landed.raw_to_processed(spark, root, f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
    write_landed(root, FILES)
    typed = _typed(spark, root)
    upsert.merge_by_id(spark, typed.filter(F.col("file_name").endswith("export_1.csv")), f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
    votes = {r.Id: r.HelpfulnessDenominator for r in cleaning.read_processed(spark, f"{tmp_dir}/z").collect()}
    assert votes == {1: 2, 2: 1}


def test_quarantine_of_clean_and_merge_reads_as_one_and_follows_mended_files(spark, tmp_dir):
    def rejects():
        return sorted((r.source_file, r.ProductId) for r in spark.read.parquet(f"{tmp_dir}/q/rule=schema_violation").collect())

    # Made-up files: each has one review without a score; then the second lands again, mended.
    good, bad = "1,B1,U1,N1,0,0,5,0,s,t", "2,B2,U1,N1,0,0,,0,s,t"
    root = write_landed(f"{tmp_dir}/landed", {"a.csv": ("2012-11-01T00:00:00", [HEADER, good, bad])})
    landed.raw_to_processed(spark, root, f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
    for last, expected in ((bad, [("a.csv", "B2"), ("b.csv", "B2")]), (good, [("a.csv", "B2")])):
        write_landed(root, {"b.csv": ("2012-12-01T00:00:00", [HEADER, good, last])})
        upsert.merge_by_id(spark, _typed(spark, root).filter("file_name = 'b.csv'"), f"{tmp_dir}/z", f"{tmp_dir}/q", TEST_SALT)
        assert rejects() == expected
