
import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeward.operators.quality import RowLossGateError
from lakeward.plans import cleaning, curation, landed, serving
from lakeward.plans.cleaning import PROCESSED_REVIEWS_SQL
from lakeward.schema import PROCESSED_COLUMNS
from lakeward.sources import readers

from .conftest import TEST_SALT, multiset, reference
from .files import write_from_records
from .test_quality import DEMO, SCHEMA


def test_demo_rows_through_the_job(spark, tmp_dir):
    raw = spark.createDataFrame(DEMO, SCHEMA)
    counts = cleaning.run_cleaning(raw, f"{tmp_dir}/processed", f"{tmp_dir}/quarantine", TEST_SALT)
    assert (counts.raw, counts.quarantined, counts.valid, counts.processed) == (4, 2, 2, 2)
    assert counts.null_counts["Id"] == 1 and counts.null_counts["Score"] == 1
    q = spark.read.parquet(f"{tmp_dir}/quarantine/rule=schema_violation").collect()
    assert {r.ProfileName for r in q} == {"Omar Finch", "Pia Lund"}
    out = {r.Id: r for r in cleaning.read_processed(spark, f"{tmp_dir}/processed").collect()}
    assert out[1].UserId == "2d94a977e618296c66960e28f3b5a7f7a8613d2ff5e8574c9cd43c51b0b1a0a2"
    assert out[1].SentimentBand == "Positive" and out[4].SentimentBand == "Neutral"
    assert str(out[1].ReviewDate) == "2009-02-13" and out[1].HelpfulnessRatio == 1.0
    assert list(cleaning.read_processed(spark, f"{tmp_dir}/processed").columns) == list(PROCESSED_COLUMNS)


def test_failed_gate_leaves_processed_zone_untouched(spark, tmp_dir):
    good = spark.createDataFrame(DEMO, SCHEMA)
    cleaning.run_cleaning(good, f"{tmp_dir}/processed", f"{tmp_dir}/quarantine", TEST_SALT)
    before = multiset(cleaning.read_processed(spark, f"{tmp_dir}/processed").collect())
    bad_rows = [(i, "B", "U", "n", 0, 0, None, 0, "s", "t") for i in range(6)] + DEMO
    with pytest.raises(RowLossGateError) as err:
        cleaning.run_cleaning(spark.createDataFrame(bad_rows, SCHEMA), f"{tmp_dir}/processed", f"{tmp_dir}/quarantine", TEST_SALT)
    assert err.value.raw_count == 10 and err.value.valid_count == 2
    assert multiset(cleaning.read_processed(spark, f"{tmp_dir}/processed").collect()) == before
    assert spark.read.parquet(f"{tmp_dir}/quarantine/rule=schema_violation").count() == 8


def test_clean_run_after_dirty_run_empties_quarantine(spark, tmp_dir):
    cleaning.run_cleaning(spark.createDataFrame(DEMO, SCHEMA), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    clean = [r for r in DEMO if r[0] is not None and r[6] is not None]
    cleaning.run_cleaning(spark.createDataFrame(clean, SCHEMA), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    assert spark.read.parquet(f"{tmp_dir}/q/rule=schema_violation").count() == 0


def test_empty_input_passes_and_writes_nothing(spark, tmp_dir):
    counts = cleaning.run_cleaning(spark.createDataFrame([], SCHEMA), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    assert (counts.raw, counts.processed) == (0, 0)
    assert cleaning.read_processed(spark, f"{tmp_dir}/p").count() == 0
    assert all(v == 0 for v in counts.null_counts.values())


def test_output_inside_input_is_refused(spark, tmp_dir):
    with pytest.raises(ValueError):
        cleaning.run_cleaning(
            spark.createDataFrame(DEMO, SCHEMA), f"{tmp_dir}/in/p", f"{tmp_dir}/q", TEST_SALT, input_paths=(f"{tmp_dir}/in",)
        )


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_processed_zone_matches_reference_sql_and_reruns_identically(spark, request, folder, tmp_dir):
    path = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{path}/reviews.parquet")
    cleaning.run_cleaning(raw, f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    first = multiset(cleaning.read_processed(spark, f"{tmp_dir}/p").collect())
    assert first == multiset(reference(path, PROCESSED_REVIEWS_SQL))
    cleaning.run_cleaning(
        raw.repartition(3), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT, persist_input=False, balance_files=False
    )
    assert multiset(cleaning.read_processed(spark, f"{tmp_dir}/p").collect()) == first
    ids = cleaning.read_processed(spark, f"{tmp_dir}/p").groupBy("Id").count().filter("count > 1").count()
    assert ids == 0


def test_landed_files_to_sql_tables(spark, sf001, tmp_dir):
    pdf = pq.read_table(f"{sf001}/review_files.parquet").to_pandas()
    root = write_from_records(f"{tmp_dir}/landed", pdf)
    stages = {r.stage: r for r in landed.lake_refresh(spark, root, f"{tmp_dir}/lake", TEST_SALT, database="lakeward_test").collect()}
    typed = readers.csv_scan_typed(spark, root)
    assert stages["raw"].rows == typed.count()
    assert stages["quarantined"].rows == typed.filter("Id IS NULL OR Score IS NULL").count()
    assert stages["valid"].rows == stages["raw"].rows - stages["quarantined"].rows
    assert stages["processed"].rows == stages["valid"].rows - stages["duplicates_removed"].rows
    lost = 100.0 * (stages["raw"].rows - stages["processed"].rows) / stages["raw"].rows
    assert all(abs(r.pct_lost - lost) < 1e-9 for r in stages.values())
    # The processed zone equals the reference SQL over the typed rows.
    con = duckdb.connect()
    con.register("reviews", typed.toArrow())
    want = con.execute(PROCESSED_REVIEWS_SQL.replace("{salt}", TEST_SALT)).fetchall()
    assert multiset(cleaning.read_processed(spark, f"{tmp_dir}/lake/processed").collect()) == multiset(want)
    # Serving SQL answers from the registered tables, in order.
    years = [r.ReviewYear for r in serving.sql_yearly_trends(spark, "lakeward_test").collect()]
    assert len(years) == stages["yearly_review_trends"].rows and years[1:] == sorted(years[1:])
    counts = [r.ReviewCount for r in serving.sql_top_reviewers(spark, "lakeward_test").collect()]
    assert counts == sorted(counts, reverse=True)


def test_external_tables_reregister_and_read_in_place(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    cleaning.run_cleaning(raw, f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    rows = curation.run_curation(spark, f"{tmp_dir}/p", f"{tmp_dir}/c")
    cols = serving.register_external_tables(spark, f"{tmp_dir}/c", "lakeward_reg").collect()
    serving.register_external_tables(spark, f"{tmp_dir}/c", "lakeward_reg")
    assert len(cols) == 12
    assert [(r.column_name, r.data_type) for r in cols if r.table_name == "top_reviewer_cohort"] == [
        ("UserId", "string"), ("ReviewCount", "bigint"), ("AvgScore", "double"), ("VsOverallAvg", "double")
    ]
    tables = [t.name for t in spark.catalog.listTables("lakeward_reg")]
    assert sorted(tables) == sorted(rows)
    for name, n in rows.items():
        assert spark.table(f"lakeward_reg.{name}").count() == n
        assert multiset(spark.table(f"lakeward_reg.{name}").collect()) == multiset(spark.read.parquet(f"{tmp_dir}/c/{name}").collect())


def test_balanced_write_keeps_each_year_in_few_files(spark, sf01, tmp_dir):
    raw = spark.read.parquet(f"{sf01}/reviews.parquet").repartition(8)
    cleaning.run_cleaning(raw, f"{tmp_dir}/plain", f"{tmp_dir}/q1", TEST_SALT, persist_input=False, balance_files=False)
    cleaning.run_cleaning(raw, f"{tmp_dir}/bal", f"{tmp_dir}/q2", TEST_SALT, persist_input=False)

    def files_per_year(path):
        z = readers.read_processed_zone(spark, path)
        return {r.ReviewYear: r.n for r in z.groupBy("ReviewYear").agg(F.count_distinct("_metadata.file_path").alias("n")).collect()}

    plain, bal = files_per_year(f"{tmp_dir}/plain"), files_per_year(f"{tmp_dir}/bal")
    assert set(plain) == set(bal)
    assert sum(bal.values()) <= sum(plain.values())
    assert multiset(cleaning.read_processed(spark, f"{tmp_dir}/bal").collect()) == multiset(
        cleaning.read_processed(spark, f"{tmp_dir}/plain").collect()
    )


def test_quarantine_can_be_masked(spark, tmp_dir):
    cleaning.run_cleaning(spark.createDataFrame(DEMO, SCHEMA), f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT, mask_quarantine=True)
    rows = spark.read.parquet(f"{tmp_dir}/q/rule=schema_violation").collect()
    assert {r.ProfileName for r in rows} == {"REDACTED"} and all(len(r.UserId) == 64 for r in rows)


@pytest.mark.parametrize("balance", [True, False])
def test_write_that_fails_leaves_the_old_zone(spark, tmp_dir, monkeypatch, balance):
    raw = spark.createDataFrame(DEMO, SCHEMA)
    cleaning.run_cleaning(raw, f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT)
    before = multiset(cleaning.read_processed(spark, f"{tmp_dir}/p").collect())
    process = cleaning.process_valid

    def failing(valid, salt):
        return process(valid, salt).withColumn("Summary", F.raise_error(F.lit("made-up failure")).cast("string"))

    monkeypatch.setattr(cleaning, "process_valid", failing)
    with pytest.raises(Exception, match="made-up failure"):
        cleaning.run_cleaning(raw, f"{tmp_dir}/p", f"{tmp_dir}/q", TEST_SALT, balance_files=balance)
    assert multiset(cleaning.read_processed(spark, f"{tmp_dir}/p").collect()) == before
