import csv
import io

import pyarrow.parquet as pq
import pytest

from lakeward.schema import REVIEW_COLUMNS
from lakeward.sources import landing

from .conftest import multiset, reference

# Landed records in these tests are made up: short review lines, headers with
# quotes, byte-order marks, swapped names and carriage returns.
RECORD_SCHEMA = "file_name string, landed_at timestamp, record_no int, record string"


def _records(spark, files):
    rows = []
    for name, recs in files.items():
        rows += [(name, None, i, r) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


HEADER = ",".join(REVIEW_COLUMNS)
SWAPPED = "id,productid,userid,profilename,helpfulnessnumerator,helpfulnessdenominator,score,time,text,summary\r"


def test_header_check(spark):
    recs = _records(
        spark,
        {
            "a.csv": [HEADER, "1,p,u,n,0,0,5,1,s,t"],
            "b.csv": ["﻿" + ",".join(f'"{c}"' for c in REVIEW_COLUMNS)],
            "c.csv": [SWAPPED],
            "d.csv": [HEADER + ",Extra"],
        },
    )
    got = {r.file_name: (r.header, r.matches) for r in landing.header_check(recs).collect()}
    assert {k: v[1] for k, v in got.items()} == {"a.csv": True, "b.csv": True, "c.csv": False, "d.csv": False}
    assert got["c.csv"][0] == SWAPPED


def test_column_map_follows_each_files_header(spark):
    recs = _records(
        spark,
        {
            "a.csv": [HEADER, "1,p,u,n,0,0,5,1,sum,text", "", "2,p,u,n,0,0,5,1,s"],
            "b.csv": [SWAPPED, "3,p,u,n,0,0,5,1,sum3,text3\r", "\r"],
            "c.csv": ["Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Note", "4,p,u,n,0,0,5,1,s4,x"],
        },
    )
    got = {r.Id: r for r in landing.column_map(recs).collect()}
    assert sorted(got) == ["1", "3", "4"]
    assert (got["1"].Summary, got["1"].Text) == ("sum", "text")
    assert (got["3"].Summary, got["3"].Text) == ("text3", "sum3")
    assert got["4"].Text is None and got["4"].Summary == "s4"


def test_skip_log_keeps_record_text(spark):
    recs = _records(spark, {"a.csv": [HEADER, "1,p,u,n,0,0,5,1,s", '2,p,u,"n, x",0,0,5,1,s,t', "3,p,u,n,0,0,5,1,s,t,x\r", ""]})
    got = [(r.record_no, r.record) for r in landing.skip_log(recs).orderBy("record_no").collect()]
    assert got == [(1, "1,p,u,n,0,0,5,1,s"), (3, "3,p,u,n,0,0,5,1,s,t,x\r")]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("op,sql", [("skip_log", landing.SKIP_LOG_SQL), ("header_check", landing.HEADER_CHECK_SQL)])
def test_landing_reports_match_reference_sql(spark, request, folder, op, sql):
    path = request.getfixturevalue(folder)
    out = getattr(landing, op)(spark.read.parquet(f"{path}/review_files.parquet")).collect()
    assert multiset(out) == multiset(reference(path, sql))


def _python_column_map(pdf):
    """Brute-force reference: map each ten-field record by its file's header with Python's csv module."""
    out = []
    for _, g in pdf.sort_values(["file_name", "record_no"]).groupby("file_name"):
        recs = list(g["record"])
        names = [h.strip('"').lower() for h in recs[0].lstrip("﻿").rstrip("\r").split(",")]
        for r in recs[1:]:
            r = r[:-1] if r.endswith("\r") else r
            if r == "":
                continue
            fields = next(csv.reader(io.StringIO(r, newline="")))
            if len(fields) != 10:
                continue
            row = []
            for c in REVIEW_COLUMNS:
                v = fields[names.index(c.lower())] if c.lower() in names else None
                row.append(None if v == "" else v)
            out.append(tuple(row))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_map_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    pdf = pq.read_table(f"{path}/review_files.parquet").to_pandas()
    got = landing.column_map(spark.read.parquet(f"{path}/review_files.parquet")).collect()
    norm = lambda v: v.replace("\r\n", "\n") if isinstance(v, str) else v
    assert multiset([tuple(norm(x) for x in r) for r in got]) == multiset(
        [tuple(norm(x) for x in r) for r in _python_column_map(pdf)]
    )


def test_landing_copy_writes_txt_and_log(spark, sf001, tmp_dir):
    records = spark.read.parquet(f"{sf001}/review_files.parquet")
    kept, log = landing.landing_copy(records, f"{tmp_dir}/raw", f"{tmp_dir}/quarantine/skipped")
    assert kept.count() == landing.column_map(records).count()
    assert log.count() == landing.skip_log(records).count()
    data = landing.data_records(records).count()
    assert kept.count() + log.count() == data


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_file_landing_copy_equals_record_level_copy(spark, request, folder, tmp_dir):
    from .files import write_from_records

    path = request.getfixturevalue(folder)
    pdf = pq.read_table(f"{path}/review_files.parquet").to_pandas()
    root = write_from_records(f"{tmp_dir}/landed", pdf)
    kept, log = landing.landing_copy_files(spark, root, f"{tmp_dir}/raw", f"{tmp_dir}/q/skipped")
    records = spark.read.parquet(f"{path}/review_files.parquet")
    norm = lambda v: v.replace("\r\n", "\n") if isinstance(v, str) else v
    assert multiset([tuple(norm(x) for x in r) for r in kept.collect()]) == multiset(
        [tuple(norm(x) for x in r) for r in landing.column_map(records).collect()]
    )
    want_log = [(r.file_name, r.record.rstrip("\r")) for r in landing.skip_log(records).collect()]
    assert multiset(log.collect()) == multiset(want_log)
    files = [f for f in __import__("os").listdir(f"{tmp_dir}/raw") if f.endswith(".txt")]
    assert files
