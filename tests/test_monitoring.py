import pandas as pd
import pyarrow.parquet as pq
import pytest

from lakeward.operators import monitoring
from lakeward.plans import cleaning
from lakeward.plans.cleaning import processed_reviews
from lakeward.sources import readers

from .conftest import TEST_SALT, multiset, reference
from .files import HEADER, write_from_records, write_landed


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_vote_anomalies_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    p = processed_reviews(spark.read.parquet(f"{path}/reviews.parquet"), TEST_SALT)
    got = monitoring.vote_anomalies_by_year(p).collect()
    assert multiset(got) == multiset(reference(path, monitoring.VOTE_ANOMALIES_BY_YEAR_SQL))


def test_zone_partition_report(spark, sf01, tmp_dir):
    cleaning.run_cleaning(spark.read.parquet(f"{sf01}/reviews.parquet"), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    zone = readers.read_processed_zone(spark, f"{tmp_dir}/p")
    rows = monitoring.zone_partition_report(zone).collect()
    assert sum(r.rows for r in rows) == zone.count()
    assert abs(sum(r.row_share for r in rows) - 1.0) < 1e-9
    by_year = {r.ReviewYear: r.rows for r in zone.groupBy("ReviewYear").count().withColumnRenamed("count", "rows").collect()}
    assert {r.ReviewYear: r.rows for r in rows} == by_year
    assert all(r.files >= 1 for r in rows)


def _late_reference(typed: pd.DataFrame) -> dict:
    """Brute force: for each file, scan every file landed strictly before it."""
    valid = typed[typed.Id.notna() & typed.Score.notna()]
    landed = typed.groupby("file_name").landed_at.first()
    out = {}
    for f, t in landed.items():
        earlier = valid[valid.landed_at < t]
        secs = (earlier.landed_at - pd.Timestamp("1970-01-01")).dt.total_seconds()
        plausible = earlier[earlier.Time <= secs]
        bar = plausible.Time.max() if len(plausible) else None
        mine = valid[valid.file_name == f]
        late = int((mine.Time < bar).sum()) if bar is not None and not pd.isna(bar) else 0
        out[f] = (None if bar is None or pd.isna(bar) else int(bar), len(mine), late)
    return out


def test_late_reviews_small(spark, tmp_dir):
    # Made-up landed files: day one has two arrivals, then a late file and a same-instant pair.
    files = {
        "a.csv": ("2012-11-01T08:00:00", [HEADER, "1,B,U,N,0,0,5,1000,s,t", "2,B,U,N,0,0,5,9999999999,s,t"]),
        "b.csv": ("2012-11-01T09:00:00", [HEADER, "3,B,U,N,0,0,5,500,s,t", "4,B,U,N,0,0,5,2000,s,t"]),
        "c.csv": ("2012-11-02T09:00:00", [HEADER, "5,B,U,N,0,0,5,1500,s,t", "6,B,U,N,0,0,,100,s,t"]),
        "d.csv": ("2012-11-03T09:00:00", [HEADER, "7,B,U,N,0,0,5,1999,s,t"]),
        "e.csv": ("2012-11-03T09:00:00", [HEADER, "8,B,U,N,0,0,5,5000,s,t"]),
    }
    root = write_landed(tmp_dir, files)
    got = {r.file_name: (r.newest_earlier_time, r.valid_rows, r.late_rows) for r in monitoring.late_reviews_by_file(readers.read_landed_csv(spark, root, file_info=True)).collect()}
    assert got == {
        "a.csv": (None, 2, 0),
        "b.csv": (1000, 2, 1),
        "c.csv": (2000, 1, 1),
        "d.csv": (2000, 1, 1),
        "e.csv": (2000, 1, 0),
    }


def test_late_reviews_match_brute_force(spark, sf001, tmp_dir):
    pdf = pq.read_table(f"{sf001}/review_files.parquet").to_pandas()
    root = write_from_records(tmp_dir, pdf)
    typed = readers.read_landed_csv(spark, root, file_info=True)
    got = {r.file_name: (r.newest_earlier_time, r.valid_rows, r.late_rows) for r in monitoring.late_reviews_by_file(typed).collect()}
    assert got == _late_reference(typed.toPandas())


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_resent_files_match_exact_content_comparison(spark, request, folder):
    path = request.getfixturevalue(folder)
    pdf = pq.read_table(f"{path}/review_files.parquet").to_pandas()
    content = {f: tuple(g.sort_values("record_no").record) for f, g in pdf.groupby("file_name")}
    landed = pdf.groupby("file_name").landed_at.first()
    want = {}
    for f in content:
        same = sorted((landed[o], o) for o in content if content[o] == content[f])
        want[f] = (same[0][1], same[0][1] != f)
    got = {r.file_name: (r.original_file, r.is_resend) for r in monitoring.resent_files(spark.read.parquet(f"{path}/review_files.parquet")).collect()}
    assert got == want
    assert any(v[1] for v in want.values())
