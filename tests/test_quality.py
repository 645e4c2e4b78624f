import pytest

from lakeward.operators import quality
from lakeward.operators.quality import RowLossGateError, enforce_gate, gate_passes

from .conftest import multiset, reference

SCHEMA = (
    "Id bigint, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, "
    "HelpfulnessDenominator int, Score int, Time bigint, Summary string, Text string"
)

# Four review rows made up for the tests: two valid, one without a score, one without an id.
DEMO = [
    (1, "B00TESTAA1", "U001", "Nora Quill", 6, 6, 4, 1234567890, "Sturdy kettle", "Boils fast and pours well."),
    (2, "B00TESTAA2", "AREADER2", "Omar Finch", 1, 5, None, 1199145600, "Thin mug", "The handle broke in a week."),
    (None, "B00TESTAA3", "AREADER3", "Pia Lund", 0, 2, 5, 1293840000, "Green tea", "Fresh, a little bitter."),
    (4, "B00TESTAA4", "AREADER4", "Quentin Roe", 2, 8, 3, 1325376000, "Plain rice", "Does what it should."),
]


def test_quarantine_split_demo_rows(spark):
    df = spark.createDataFrame(DEMO, SCHEMA)
    flags = {r.ProductId: r.quarantined for r in quality.quarantine_split(df).collect()}
    assert flags == {"B00TESTAA1": False, "B00TESTAA2": True, "B00TESTAA3": True, "B00TESTAA4": False}
    valid, rejected = quality.split_valid_rejected(df)
    assert valid.count() == 2 and rejected.count() == 2


@pytest.mark.parametrize(
    "raw,valid,threshold,passes",
    [(4, 2, 0.5, True), (10, 4, 0.5, False), (0, 0, 0.5, True), (10, 7, 0.8, False), (10, 8, 0.8, True)],
)
def test_gate_cases(raw, valid, threshold, passes):
    assert gate_passes(raw, valid, threshold) is passes
    if passes:
        enforce_gate(raw, valid, threshold)
    else:
        with pytest.raises(RowLossGateError) as err:
            enforce_gate(raw, valid, threshold)
        assert str(raw) in str(err.value) and str(valid) in str(err.value)


def test_row_loss_verdict_on_demo_and_empty(spark):
    df = spark.createDataFrame(DEMO, SCHEMA)
    r = quality.row_loss_verdict(df).first()
    assert (r.raw_count, r.valid_count, r.min_retained, r.passed) == (4, 2, 0.5, True)
    empty = spark.createDataFrame([], SCHEMA)
    r = quality.row_loss_verdict(empty).first()
    assert (r.raw_count, r.valid_count, r.passed) == (0, 0, True)


def test_dedup_survivor_is_the_same_under_any_partitioning(spark):
    rows = [
        (7, "B2", "U1", "n", 1, 2, 5, 10, "s", "t "),
        (7, "B1", "U1", "n", 1, 3, 5, 10, "s", "t"),
        (7, "B1", "U1", "n", 1, 2, 5, 10, "s", "t"),
        (8, "B9", None, None, 0, 0, 4, None, None, None),
        (8, "B9", "U2", None, 0, 0, 4, None, None, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    picks = set()
    for n in (1, 3, 5):
        out = quality.dedup_by_key(df.repartition(n), ("Id",)).orderBy("Id").collect()
        picks.add(tuple(tuple(r) for r in out))
    assert len(picks) == 1
    (rows_out,) = picks
    assert rows_out[0] == (7, "B1", "U1", "n", 1, 2, 5, 10, "s", "t")
    assert rows_out[1][2] == "U2"


def test_dedup_keeps_valid_copy_when_other_copy_rejected(spark):
    rows = [(5, "B", "U", "n", 0, 0, None, 1, "s", "t"), (5, "B", "U", "n", 0, 0, 4, 1, "s", "t")]
    valid, _ = quality.split_valid_rejected(spark.createDataFrame(rows, SCHEMA))
    out = quality.dedup_by_key(valid, ("Id",)).collect()
    assert len(out) == 1 and out[0].Score == 4


def test_duplicate_id_report_small(spark):
    rows = [
        (1, "B", "U", "n", 0, 0, 5, 1, "s", "t"),
        (1, "B", "U", "n", 0, 0, 5, 1, "s", "t"),
        (1, "B", "U", "n", 0, 0, None, 1, "s", "t"),
        (2, "B", "U", "n", 0, 0, 5, 1, "s", "t"),
        (None, "B", "U", "n", 0, 0, 5, 1, "s", "t"),
        (None, "B", "U", "n", 0, 0, 5, 1, "s", "t"),
    ]
    out = quality.duplicate_id_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in out] == [(1, 3, 2, 2)]


def test_null_counts_empty_and_blank(spark):
    df = spark.createDataFrame([("", " ", float("nan")), (None, "x", None)], "a string, b string, c double")
    assert [tuple(r) for r in quality.null_counts(df).collect()] == [("a", 1), ("b", 0), ("c", 1)]
    empty = spark.createDataFrame([], "a string, b int")
    assert [tuple(r) for r in quality.null_counts(empty).collect()] == [("a", 0), ("b", 0)]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame(DEMO + [(None, "B", "U", "n", 0, 0, None, 0, "s", "t")], SCHEMA)
    got = {r.reason: r.rows for r in quality.quarantine_reasons(df).collect()}
    assert got == {"null_score": 1, "null_id": 1, "null_id_and_score": 1}


def test_csv_field_count(spark):
    # Made-up records with quotes, escaped quotes and separators inside quotes.
    cases = {
        'a,b,c': 3,
        '"a,b",c': 2,
        '"x ""y, z"" w",2,3\r': 3,
        '': 1,
        '1,"two\nlines",3,': 4,
        '"",,': 3,
    }
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.n for r in df.select("r", quality.csv_field_count("r").alias("n")).collect()}
    assert got == cases


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "op,sql",
    [
        ("quarantine_split", quality.QUARANTINE_SPLIT_SQL),
        ("dedup", quality.DEDUP_BY_KEY_SQL),
        ("duplicate_id_report", quality.DUPLICATE_ID_REPORT_SQL),
        ("null_counts", quality.NULL_COUNTS_SQL),
        ("row_loss_verdict", quality.ROW_LOSS_GATE_SQL),
    ],
)
def test_quality_matches_reference_sql(spark, request, folder, op, sql):
    path = request.getfixturevalue(folder)
    df = spark.read.parquet(f"{path}/reviews.parquet")
    if op == "dedup":
        out = quality.dedup_by_key(quality.split_valid_rejected(df)[0], ("Id",))
    else:
        out = getattr(quality, op)(df)
    assert multiset(out.collect()) == multiset(reference(path, sql))
