from datetime import datetime

from cropsentinel.plans import panel
from cropsentinel.streaming import jobs


def test_stream_upserts_equal_batch_and_restart_is_idempotent(spark, sf_dir, tmp_path):
    work = str(tmp_path / "stream")
    first = jobs.stream_panel_upserts(spark, sf_dir, workdir=work)
    again = jobs.stream_panel_upserts(spark, sf_dir, workdir=work)  # resumes from the checkpoint
    batch = panel.current_panel(spark, sf_dir)
    for got in (first, again):
        assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_hourly_counts_drop_late_requests(spark, sf_dir, tmp_path):
    from tests.oracle import assert_matches
    from cropsentinel.plans import reports_sql

    got = jobs.stream_request_counts_hourly(spark, sf_dir, workdir=str(tmp_path / "hourly"))
    assert_matches(got, sf_dir, reports_sql.STREAM_REQUEST_COUNTS_HOURLY_SQL)


def test_hourly_windows_are_published_once_when_final(spark, tmp_path):
    """Requests made up for the test arrive in two files, with a run after each."""
    at = lambda hour, minute: datetime(2025, 3, 1, hour, minute)

    def deliver(rows):
        rows = [(i, 1, asked, got, "api", 2020, region, "Teff") for i, asked, got, region in rows]
        frame = spark.createDataFrame(rows, jobs.REQUEST_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "risk_requests.parquet"))

    def run(**options):
        got = jobs.stream_request_counts_hourly(spark, str(tmp_path), workdir=str(tmp_path / "work"), **options)
        return sorted((r.window_start.hour, r.region, r.requests) for r in got.collect())

    deliver([
        (1, at(1, 10), at(1, 11), "A"), (1, at(1, 10), at(1, 11), "A"), (2, at(1, 50), at(2, 59), " A "),
        (3, at(1, 5), at(3, 1), "A"), (4, at(1, 20), at(3, 2), None), (5, at(4, 30), at(4, 30), "B"),
    ])
    assert run(log_ended=False) == [(1, "A", 2)]
    assert run() == [(1, "A", 2), (4, "B", 1)]
    deliver([(6, at(4, 40), at(4, 41), "B"), (7, at(9, 0), at(9, 0), "A")])
    assert run(log_ended=False) == [(1, "A", 2), (4, "B", 2)]
    assert run() == [(1, "A", 2), (4, "B", 2), (9, "A", 1)]


def test_streamed_answers_equal_the_batch_and_restart_repeats_none(spark, sf_dir, tmp_path):
    from cropsentinel.plans import serving

    batch = serving.serve_risk_requests(spark, sf_dir)
    for _ in range(2):  # the second run resumes from the checkpoint
        got = jobs.stream_risk_requests(spark, sf_dir, workdir=str(tmp_path / "answers"))
        assert got.count() == batch.count() > 0
        assert got.exceptAll(batch).count() == 0


def test_request_ids_are_kept_on_disk_and_empty_epochs_answer_nothing(spark, sf_dir, tmp_path, monkeypatch):
    answered = []

    def answer(batch, *rest, original=jobs.answer_requests):
        answered.append(batch.count())
        return original(batch, *rest)

    monkeypatch.setattr(jobs, "answer_requests", answer)
    before = spark.conf.get(jobs.STATE_PROVIDER)
    jobs.stream_risk_requests(spark, sf_dir, workdir=str(tmp_path / "answers"))
    # A last epoch without requests only drops ids that are too old to come again.
    assert len(answered) == 1 and answered[0] > 0
    assert "RocksDBStateStoreProvider" in (tmp_path / "answers/checkpoint/offsets/0").read_text()
    assert spark.conf.get(jobs.STATE_PROVIDER) == before
