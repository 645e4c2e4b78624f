"""Property tests: Spark expressions against plain-Python statements of the same rule."""

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeward.functions.casts import lenient_bigint, lenient_int
from lakeward.operators import marts, quality
from lakeward.plans.cleaning import processed_reviews

from .conftest import TEST_SALT

_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]*)$")


def python_lenient(text, bits):
    if text is None:
        return None
    t = text.strip(" ")
    if not _NUMBER.match(t):
        return None
    sign = -1 if t.startswith("-") else 1
    whole = t.lstrip("+-").split(".")[0] or "0"
    n = sign * int(whole)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


number_like = st.one_of(
    st.from_regex(r"\A[ ]{0,2}[+-]?[0-9]{0,12}(\.[0-9]{0,3})?[ ]{0,2}\Z", fullmatch=True),
    st.text(alphabet="0123456789+-. eE", max_size=8),
    st.none(),
)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(number_like, min_size=1, max_size=60))
def test_lenient_casts_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = df.select("raw", lenient_int("raw").alias("i"), lenient_bigint("raw").alias("b")).collect()
    for r in got:
        assert r.i == python_lenient(r.raw, 32), r.raw
        assert r.b == python_lenient(r.raw, 64), r.raw


field = st.text(alphabet='ab ,"\n', max_size=6)


def to_record(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@SLOW
@given(st.lists(st.lists(field, min_size=1, max_size=12), min_size=1, max_size=40))
def test_field_count_matches_python_csv(spark, rows):
    records = [to_record(f) for f in rows]
    df = spark.createDataFrame([(r,) for r in records], "r string")
    got = [x.n for x in df.select(quality.csv_field_count("r").alias("n")).collect()]
    want = [len(next(csv.reader(io.StringIO(r, newline="")), [""])) if r else 1 for r in records]
    assert got == want


def test_yearly_totals_sum_to_processed_rows(spark, sf01):
    p = processed_reviews(spark.read.parquet(f"{sf01}/reviews.parquet"), TEST_SALT)
    total = sum(r.TotalReviews for r in marts.yearly_review_trends(p).collect())
    monthly = sum(r.TotalReviews for r in marts.monthly_review_trends(p).collect())
    assert total == monthly == p.count()


# Made-up review rows: small value pools so ids repeat and copies differ slightly.
review_row = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["B1", "B2", None]),
    st.sampled_from(["U1", "U2", "u1", "", None]),
    st.sampled_from(["Ann", "Bo, Jr", None]),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.sampled_from([-1, 0, 1, 3, 4, 5, 69])),
    st.one_of(st.none(), st.sampled_from([0, 946684800, 1325376000, 2147483648, 4102444800, -86401])),
    st.sampled_from(["ok", "ok ", None]),
    st.sampled_from(["t", "t\n", 'say "x"', ""]),
)


@SLOW
@given(st.lists(review_row, min_size=0, max_size=40))
def test_cleaning_matches_sql_on_random_rows(spark, rows):
    import duckdb

    from lakeward.operators.quality import RowLossGateError
    from lakeward.plans.cleaning import PROCESSED_REVIEWS_SQL

    from .conftest import multiset
    from .test_quality import SCHEMA

    df = spark.createDataFrame(rows, SCHEMA)
    valid = sum(1 for r in rows if r[0] is not None and r[6] is not None)
    if valid < len(rows) * 0.5:
        try:
            processed_reviews(df, TEST_SALT)
        except RowLossGateError:
            return
        raise AssertionError("gate should have failed")
    got = processed_reviews(df.repartition(3), TEST_SALT).collect()
    con = duckdb.connect()
    con.register("reviews", df.toArrow())
    want = con.execute(PROCESSED_REVIEWS_SQL.replace("{salt}", TEST_SALT)).fetchall()
    assert multiset(got) == multiset(want)
