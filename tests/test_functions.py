import datetime


from lakeward.functions import (
    derive_review_features,
    epoch_to_calendar,
    lenient_bigint,
    lenient_int,
    mask_personal_fields,
    redact_column,
    safe_ratio,
    salted_hash,
    score_band,
)

from .conftest import TEST_SALT


def test_lenient_int_vectors(spark):
    cases = {
        "3.7": 3, "-2.9": -2, " 4 ": 4, "+5": 5, "5.": 5, ".5": 0, ".": 0, "-0": 0,
        "1e2": None, "abc": None, "": None, "99999999999": None, "N/A": None,
        "null": None, "five": None, "+": None, "1.2.3": None, "2147483647": 2147483647,
        "-2147483648": -2147483648, "2147483648": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: r.v for r in df.select("raw", lenient_int("raw").alias("v")).collect()}
    for k, want in cases.items():
        assert got[k] == want, k
    assert got[None] is None


def test_lenient_bigint_range(spark):
    df = spark.createDataFrame([("99999999999",), ("9223372036854775808",), ("4102444800.9",)], "raw string")
    got = [r.v for r in df.select(lenient_bigint("raw").alias("v")).collect()]
    assert got == [99999999999, None, 4102444800]


def test_lenient_cast_of_integers_is_identity(spark):
    df = spark.createDataFrame([(5,), (-1,), (69,), (None,)], "s int")
    assert [r.v for r in df.select(lenient_int("s").alias("v")).collect()] == [5, -1, 69, None]


def _reviews(spark, rows):
    """Review rows made up by each test."""
    return spark.createDataFrame(
        rows,
        "Id bigint, ProductId string, UserId string, ProfileName string, HelpfulnessNumerator int, "
        "HelpfulnessDenominator int, Score int, Time bigint, Summary string, Text string",
    )


def test_epoch_to_calendar_is_utc_whatever_the_session_zone(spark):
    rows = [
        (1, "p", "u", "n", 0, 0, 5, 1325376000, "s", "t"),
        (2, "p", "u", "n", 0, 0, 5, 2147483648, "s", "t"),
        (3, "p", "u", "n", 0, 0, 5, 4102444800, "s", "t"),
        (4, "p", "u", "n", 0, 0, 5, 0, "s", "t"),
        (5, "p", "u", "n", 0, 0, 5, None, "s", "t"),
        (6, "p", "u", "n", 0, 0, 5, -1, "s", "t"),
        (7, "p", "u", "n", 0, 0, 5, 1234567890, "s", "t"),
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = {r.Id: r for r in epoch_to_calendar(_reviews(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out[1].ReviewDate == datetime.date(2012, 1, 1) and out[1].ReviewYear == 2012 and out[1].ReviewMonth == 1
    assert out[2].ReviewDate == datetime.date(2038, 1, 19)
    assert out[3].ReviewDate == datetime.date(2100, 1, 1)
    assert out[4].ReviewDate == datetime.date(1970, 1, 1)
    assert out[5].ReviewDate is None and out[5].ReviewYear is None and out[5].ReviewMonth is None
    assert out[6].ReviewDate == datetime.date(1969, 12, 31)
    assert out[7].ReviewDate == datetime.date(2009, 2, 13)
    assert "Time" not in epoch_to_calendar(_reviews(spark, rows)).columns


def test_safe_ratio_cases(spark):
    rows = [
        (1, "p", "u", "n", 3, 2, 5, 0, "s", "t"),
        (2, "p", "u", "n", 1, 0, 5, 0, "s", "t"),
        (3, "p", "u", "n", None, 2, 5, 0, "s", "t"),
        (4, "p", "u", "n", 2, None, 5, 0, "s", "t"),
        (5, "p", "u", "n", 0, 4, 5, 0, "s", "t"),
    ]
    out = {r.Id: r.HelpfulnessRatio for r in safe_ratio(_reviews(spark, rows)).collect()}
    assert out == {1: 1.5, 2: None, 3: None, 4: None, 5: 0.0}


def test_score_band_cases(spark):
    scores = [5, 4, 3, 2, 1, 0, -1, 6, 10, 69, None]
    rows = [(i, "p", "u", "n", 0, 0, s, 0, "s", "t") for i, s in enumerate(scores)]
    out = {r.Id: r.SentimentBand for r in score_band(_reviews(spark, rows)).collect()}
    want = ["Positive", "Positive", "Neutral", "Negative", "Negative", "Negative", "Negative",
            "Positive", "Positive", "Positive", "Negative"]
    assert [out[i] for i in range(len(scores))] == want


def test_salted_hash_vectors(spark):
    # Made-up reviewer ids.
    df = spark.createDataFrame([("U001",), ("",), (None,), ("u001",)], "u string")
    got = [r.h for r in df.select(salted_hash("u", TEST_SALT).alias("h")).collect()]
    assert got[0] == "2d94a977e618296c66960e28f3b5a7f7a8613d2ff5e8574c9cd43c51b0b1a0a2"
    import hashlib

    assert got[1] == hashlib.sha256(TEST_SALT.encode()).hexdigest()
    assert got[2] is None
    assert got[3] != got[0]


def test_masking_redacts_and_hides_salt_from_plans(spark):
    # Made-up reviews with a personal name.
    rows = [(1, "p", "U001", "Alice", 1, 1, 5, 0, "Alice says", "t"), (2, "p", None, None, 0, 0, 3, 0, "s", "t")]
    masked = mask_personal_fields(_reviews(spark, rows), TEST_SALT)
    out = {r.Id: r for r in masked.collect()}
    assert out[1].ProfileName == "REDACTED" and out[2].ProfileName == "REDACTED"
    assert out[2].UserId is None
    assert out[1].Summary == "Alice says"
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        masked.explain(True)
    assert TEST_SALT not in buf.getvalue()


def test_redact_column_keeps_other_columns(spark):
    rows = [(1, "p", "U1", "", 1, 1, 5, 0, "s", "t")]
    out = redact_column(_reviews(spark, rows)).first()
    assert out.ProfileName == "REDACTED" and out.UserId == "U1"


def test_derive_review_features_keeps_every_row(spark):
    rows = [(1, "p", "u", "n", 1, 1, 5, 1234567890, "s", "t")] * 3
    out = derive_review_features(_reviews(spark, rows))
    assert out.count() == 3
    assert out.columns[-5:] == ["ReviewDate", "ReviewYear", "ReviewMonth", "HelpfulnessRatio", "SentimentBand"]
    r = out.first()
    assert (r.ReviewDate, r.HelpfulnessRatio, r.SentimentBand) == (datetime.date(2009, 2, 13), 1.0, "Positive")


def test_calendar_in_another_zone(spark):
    rows = [(1, "p", "u", "n", 0, 0, 5, 1325376000, "s", "t")]
    out = epoch_to_calendar(_reviews(spark, rows), zone="America/Los_Angeles").first()
    assert out.ReviewDate == datetime.date(2011, 12, 31) and out.ReviewYear == 2011


def test_extreme_times_and_line_breaks(spark):
    from lakeward.functions.casts import lenient_int
    from lakeward.functions.features import utc_date_of_epoch
    from lakeward.operators.profiling import profile_time_range

    df = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (1325376000000000,), (-1,), (86400,)], "Time bigint")
    dates = [str(r[0]) for r in df.filter("Time IN (-1, 86400)").select(utc_date_of_epoch("Time")).collect()]
    assert dates == ["1969-12-31", "1970-01-02"]
    df.select(utc_date_of_epoch("Time").cast("string")).collect()
    span = profile_time_range(df).first()
    assert span.min_epoch == -(2**63) and span.max_date is None
    assert spark.createDataFrame([("5\n",)], "s string").select(lenient_int("s")).first()[0] is None
