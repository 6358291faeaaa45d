import datetime as dt

from cropsentinel.operators.revisions import as_of, latest_per_key
from cropsentinel.plans.panel import current_panel, raw_panel, upsert_panel_revisions
from cropsentinel.sources.panel import PANEL_SCHEMA


def _rows():
    # Made-up workbook releases for the test.
    t = dt.datetime
    return [
        ("A", "X", 2001, 10.0, 100.0, 10.0, None, None, "w1.xlsx", 2, t(2002, 1, 1), None),
        ("A", "X", 2001, None, 120.0, 12.0, None, None, "w2.xlsx", 2, t(2005, 1, 1), "revised"),
        ("A", "X", 2001, 11.0, 130.0, 13.0, None, None, "w0.xlsx", 9, t(2005, 1, 1), None),
        ("A", "X", 2002, 20.0, 200.0, 10.0, None, None, "w1.xlsx", 3, t(2002, 1, 1), None),
    ]


def test_latest_release_wins_whole_row(spark):
    df = spark.createDataFrame(_rows(), PANEL_SCHEMA)
    got = {(r.year): r for r in latest_per_key(df).collect()}
    # Same release time: the greater source_file wins; its NULL area replaces a present one.
    assert got[2001].source_file == "w2.xlsx" and got[2001].area_ha is None
    assert got[2002].production_kg == 200.0


def test_as_of_only_counts_earlier_releases(spark):
    df = spark.createDataFrame(_rows(), PANEL_SCHEMA)
    early = {r.year: r for r in as_of(df, "2003-01-01 00:00:00").collect()}
    assert early[2001].source_file == "w1.xlsx"
    assert as_of(df, "1990-01-01 00:00:00").count() == 0


def test_upsert_job_merges_into_an_existing_table(spark, sf_dir, tmp_path):
    table = str(tmp_path / "panel")
    raw = raw_panel(spark, sf_dir)
    for name, part in (("late", "reported_at >= '2010-01-01'"), ("early", "reported_at < '2010-01-01'")):
        raw.filter(part).write.parquet(str(tmp_path / name / "crop_panel.parquet"))
        upsert_panel_revisions(spark, str(tmp_path / name), table, name)
    got = upsert_panel_revisions(spark, str(tmp_path / "late"), table, "late")  # delivered again
    want = current_panel(spark, sf_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rows_that_arrive_between_runs_are_merged(spark, sf_dir, tmp_path):
    raw = raw_panel(spark, sf_dir)
    folder, table = str(tmp_path / "data"), str(tmp_path / "panel")
    raw.filter("sheet_row % 3 = 0").write.parquet(f"{folder}/crop_panel.parquet")
    before = upsert_panel_revisions(spark, folder, table).count()
    raw.filter("sheet_row % 3 != 0").write.mode("append").parquet(f"{folder}/crop_panel.parquet")
    after = upsert_panel_revisions(spark, folder, table).count()
    assert before < after == upsert_panel_revisions(spark, sf_dir, str(tmp_path / "whole")).count()
