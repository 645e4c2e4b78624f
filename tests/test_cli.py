import json
import os

from lakeward.__main__ import main


def test_profile_command_writes_one_json_document(spark, sf001, tmp_dir, monkeypatch):
    main(["profile", "--input", f"{sf001}/reviews.parquet", "--format", "parquet", "--output", f"{tmp_dir}/p"])
    parts = [f for f in os.listdir(f"{tmp_dir}/p") if f.startswith("part-")]
    text = "".join(open(f"{tmp_dir}/p/{f}").read() for f in parts)
    doc = json.loads(text)
    assert doc["format"] == "parquet" and doc["column_count"] == 10


def test_refresh_curate_and_merge_commands(spark, sf001, tmp_dir, monkeypatch):
    import pyarrow.parquet as pq

    from .files import write_from_records

    monkeypatch.setenv("LAKEWARD_MASKING_SALT", "made-up-salt")
    root = write_from_records(f"{tmp_dir}/landed", pq.read_table(f"{sf001}/review_files.parquet").to_pandas())
    assert main(["refresh", "--landing", root, "--lake", f"{tmp_dir}/lake", "--database", "lakeward_cli"]) == 0
    assert spark.table("lakeward_cli.yearly_review_trends").count() > 0
    assert main(["curate", "--processed", f"{tmp_dir}/lake/processed", "--curated", f"{tmp_dir}/c2"]) == 0
    assert main(["merge", "--landing", root, "--processed", f"{tmp_dir}/m", "--quarantine", f"{tmp_dir}/mq"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/m").select("Id").distinct().count() == spark.read.parquet(f"{tmp_dir}/m").count()


def test_clean_command_and_header_check(spark, tmp_dir, monkeypatch):
    from .files import HEADER, write_landed

    monkeypatch.setenv("LAKEWARD_MASKING_SALT", "made-up-salt")
    # Made-up landed file with one valid review and one without a score.
    root = write_landed(f"{tmp_dir}/landed", {"a.csv": ("2012-11-01T00:00:00", [HEADER, "1,B,U,N,0,0,5,0,s,t", "2,B,U,N,0,0,,0,s,t"])})
    assert main(["clean", "--landing", root, "--processed", f"{tmp_dir}/p", "--quarantine", f"{tmp_dir}/q", "--check-header"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/p").count() == 1
    assert spark.read.parquet(f"{tmp_dir}/q/rule=schema_violation").count() == 1


def test_land_command_fills_the_raw_zone_and_logs_skipped_records(spark, tmp_dir):
    from .files import HEADER, write_landed

    # Made-up landed file whose second record lacks fields.
    root = write_landed(f"{tmp_dir}/landed", {"a.csv": ("2012-11-01T00:00:00", [HEADER, "1,B,U,N,0,0,5,0,s,t", "2,B,U"])})
    assert main(["land", "--landing", root, "--raw", f"{tmp_dir}/raw", "--log", f"{tmp_dir}/log"]) == 0
    assert [f for f in os.listdir(f"{tmp_dir}/raw") if f.endswith(".txt")]
    assert [r.record for r in spark.read.parquet(f"{tmp_dir}/log").collect()] == ["2,B,U"]


def test_land_new_command_copies_each_file_once(spark, tmp_dir, capsys):
    from lakeward.sources.sinks import read_landing_text

    from .files import HEADER, write_landed

    # Made-up landed file with one review.
    root = write_landed(f"{tmp_dir}/landed", {"a.csv": ("2012-11-01T00:00:00", [HEADER, "1,B,U,N,0,0,5,0,s,t"])})
    for _ in range(2):
        assert main(["land-new", "--landing", root, "--raw", f"{tmp_dir}/raw", "--log", f"{tmp_dir}/log"]) == 0
    assert "a.csv" in capsys.readouterr().out
    assert read_landing_text(spark, f"{tmp_dir}/raw").count() == 1
