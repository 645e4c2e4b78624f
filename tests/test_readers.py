import csv
import io
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from lakeward.schema import REVIEW_COLUMNS
from lakeward.sources import readers, sinks

from .conftest import multiset
from .files import write_from_records, write_landed

DIRTY_SCHEMA = T.StructType(
    [
        T.StructField("k", T.IntegerType()),
        T.StructField("who", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("txt", T.StringType()),
    ]
)

# Made-up dirty CSV: escaped quotes, a line break inside quotes, a bad number,
# a short row, a long row, an empty quoted field, a decimal and a blank line.
DIRTY = [
    "k,who,n,txt",
    '1,"Al ""x, y"" Z",5,ok',
    '2,bo,4,"two',
    'lines"',
    "3,cy,oops,bad",
    "",
    "4,di,3",
    "5,ed,2,t,extra",
    '6,"",1," pad "',
    "7,fy,3.0,dec",
]


def test_dirty_csv_typed_read(spark, tmp_dir):
    write_landed(tmp_dir, {"a/b/dirty.csv": ("2012-11-01T00:00:00", DIRTY)})
    rows = {r.k: r for r in readers.read_landed_csv(spark, tmp_dir, DIRTY_SCHEMA).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert rows[1].who == 'Al "x, y" Z'
    assert rows[2].txt == "two\nlines"
    assert rows[3].n is None and rows[7].n is None
    assert rows[4].txt is None
    assert rows[5].txt == "t"
    assert rows[6].who is None and rows[6].txt == " pad "


def test_corrupt_records_and_file_info(spark, tmp_dir):
    write_landed(tmp_dir, {"x/2012-11/f.csv": ("2012-11-09T01:23:18", DIRTY)})
    rows = readers.read_landed_csv(spark, tmp_dir, DIRTY_SCHEMA, file_info=True, keep_corrupt=True).collect()
    assert {r.file_name for r in rows} == {"x/2012-11/f.csv"}
    assert str(rows[0].landed_at) == "2012-11-09 01:23:18"
    corrupt = {r.k for r in rows if r._corrupt_record is not None}
    assert corrupt == {3, 4, 5, 7}


def test_crlf_bom_and_quoted_files(spark, tmp_dir):
    # A made-up CRLF file with a byte-order mark and every field quoted.
    recs = [
        "﻿" + ",".join(f'"{c}"' for c in REVIEW_COLUMNS) + "\r",
        '"1","B1","U1","Name, Jr","1","2","5","1325376000","Sum","line1\r\nline2"\r',
        "\r",
        '"2","B2","U2","","0","0","4","","S2","T2"\r',
    ]
    write_landed(tmp_dir, {"landing/r.csv": ("2013-01-01T00:00:00", recs)})
    rows = readers.csv_scan_typed(spark, tmp_dir).orderBy("Id").collect()
    assert [r.Id for r in rows] == [1, 2]
    assert rows[0].ProfileName == "Name, Jr" and rows[0].Text in ("line1\nline2", "line1\r\nline2")
    assert rows[1].ProfileName is None and rows[1].Time is None and rows[1].Text == "T2"


def _python_parse(pdf):
    """Brute-force reference: parse every landed data record with Python's csv module."""
    out = []
    for _, g in pdf.sort_values(["file_name", "record_no"]).groupby("file_name"):
        text = "".join(r + "\n" for r in g["record"])
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        for fields in reader:
            if not fields or fields == [""]:
                continue
            fields = (fields + [None] * 10)[:10]
            out.append(tuple(None if f in ("", None) else f.replace("\r\n", "\n").rstrip("\r") if f else f for f in fields))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_scan_matches_python_csv(spark, request, folder, tmp_dir):
    path = request.getfixturevalue(folder)
    pdf = pq.read_table(f"{path}/review_files.parquet").to_pandas()
    write_from_records(tmp_dir, pdf)
    got = readers.landing_scan(spark, tmp_dir).drop("file_name").collect()
    norm = lambda v: v.replace("\r\n", "\n") if isinstance(v, str) else v
    assert multiset([tuple(norm(x) for x in r) for r in got]) == multiset(_python_parse(pdf))


def test_json_scan_keeps_corrupt_lines(spark, tmp_dir):
    # Made-up feed lines: mixed number and text scores, a cut-short line, a blank line.
    lines = [
        '{"Id": 1, "Score": 4, "Time": 100, "meta": {"crawler": "v1", "tags": ["a"]}}',
        '{"Id": 2, "Score": "5", "Time": "2011-05-27T00:00:00Z", "Text": "caf\\u00e9"}',
        '{"Id": 3, "Score": null, "Text": "café"',
        "",
    ]
    write_landed(tmp_dir, {"feed/f.jsonl": ("2012-12-04T00:00:00", lines)})
    df = readers.json_scan(spark, tmp_dir)
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types["Id"] == "bigint" and types["Score"] == "string" and types["Time"] == "string"
    rows = df.collect()
    assert len(rows) == 3
    bad = [r for r in rows if r._corrupt_record is not None]
    assert len(bad) == 1 and bad[0].Id is None and bad[0]._corrupt_record == lines[2]
    good = {r.Id: r for r in rows if r._corrupt_record is None}
    assert good[1].Score == "4" and good[2].Text == "café"


def test_text_sink_round_trip(spark, tmp_dir):
    # Made-up text rows with quotes, blanks, line breaks and an empty string.
    rows = [
        ("1", 'say "hi"', "  pad  ", "a,b", "1", "2", "5", "3", "line\nbreak", ""),
        ("2", None, "x", "y", None, None, None, None, None, "t"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in REVIEW_COLUMNS))
    sinks.write_landing_text(df, f"{tmp_dir}/raw")
    files = [f for f in os.listdir(f"{tmp_dir}/raw") if not f.startswith((".", "_"))]
    assert files and all(f.endswith(".txt") for f in files)
    text = "".join(open(f"{tmp_dir}/raw/{f}").read() for f in files)
    assert text.startswith('"Id","ProductId"') and '"say ""hi"""' in text
    back = sinks.read_landing_text(spark, f"{tmp_dir}/raw").collect()
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert multiset(back) == multiset(want)


def test_parquet_sinks_replace_contents(spark, tmp_dir):
    a = spark.createDataFrame([(2011, 1), (None, 2)], "ReviewYear int, v int")
    b = spark.createDataFrame([(2012, 3)], "ReviewYear int, v int")
    assert sinks.write_parquet_partitioned(a, f"{tmp_dir}/p") == 2
    folders = sorted(f for f in os.listdir(f"{tmp_dir}/p") if f.startswith("ReviewYear="))
    assert folders == ["ReviewYear=2011", "ReviewYear=__HIVE_DEFAULT_PARTITION__"]
    sinks.write_parquet_partitioned(b, f"{tmp_dir}/p")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/p").collect()] == [(3, 2012)]
    assert sinks.write_parquet(a, f"{tmp_dir}/m") == 2
    sinks.write_parquet(b, f"{tmp_dir}/m")
    assert spark.read.parquet(f"{tmp_dir}/m").count() == 1


def test_file_names_with_spaces_percent_and_plus(spark, tmp_dir):
    root = f"{tmp_dir}/land ing+x"
    write_landed(root, {"a b%c/f 1+2.csv": ("2012-11-01T00:00:00", ["k,who,n,txt", "1,a,2,t"])})
    rows = readers.read_landed_csv(spark, root, DIRTY_SCHEMA, file_info=True).collect()
    assert [r.file_name for r in rows] == ["a b%c/f 1+2.csv"]


def test_header_check_fails_on_mismatched_names(spark, tmp_dir):
    write_landed(tmp_dir, {"a.csv": ("2012-11-01T00:00:00", ["k,who,n,other", "1,a,2,t"])})
    with pytest.raises(Exception):
        readers.read_landed_csv(spark, tmp_dir, DIRTY_SCHEMA, check_header=True).collect()
    write_landed(f"{tmp_dir}/ok", {"b.csv": ("2012-11-01T00:00:00", ["k,who,n,txt", "1,a,2,t"])})
    assert readers.read_landed_csv(spark, f"{tmp_dir}/ok", DIRTY_SCHEMA, check_header=True).count() == 1


def test_scan_by_format_accepts_reader_options(spark, tmp_dir):
    write_landed(tmp_dir, {"a.csv": ("2012-11-01T00:00:00", DIRTY)})
    default = readers.scan_by_format(spark, tmp_dir, "csv").count()
    cleaning_dialect = readers.scan_by_format(spark, tmp_dir, "csv", {"multiLine": True, "escape": '"'}).count()
    assert default == 8 and cleaning_dialect == 7


def test_relative_root_gives_relative_file_names(spark, tmp_dir):
    write_landed(f"{tmp_dir}/landed", {"x/landed/f.csv": ("2012-11-01T00:00:00", ["k,who,n,txt", "1,a,2,t"])})
    relative = os.path.relpath(f"{tmp_dir}/landed")
    rows = readers.read_landed_csv(spark, relative, DIRTY_SCHEMA, file_info=True).collect()
    assert [r.file_name for r in rows] == ["x/landed/f.csv"]
