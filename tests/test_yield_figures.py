"""Alerts and baselines of revised yields, against plain recomputation for every release date."""

import math
import random
import statistics
from datetime import datetime

import pytest

from cropsentinel.plans.panel import typed_rows
from cropsentinel.sources.panel import RAW_PANEL_SCHEMA
from cropsentinel.streaming.yields import stream_warning_alerts, stream_yield_baselines


def release_order(row):
    return row.reported_at, row.source_file, row.sheet_row


def newest(rows):
    best = {}
    for row in sorted(rows, key=release_order):
        best[row.region, row.crop, row.year] = row
    return list(best.values())


def plain_alerts(rows):
    found = {}
    for region, at in {(r.region, r.reported_at) for r in rows}:
        known = newest(r for r in rows if r.region == region and r.reported_at <= at)
        yields = [r.yield_kg_ha for r in known if r.yield_kg_ha is not None]
        deviation = statistics.stdev(yields) if len(yields) > 1 else 0
        for r in known:
            if r.reported_at == at and r.yield_kg_ha is not None and deviation > 0:
                anomaly = (r.yield_kg_ha - statistics.fmean(yields)) / deviation
                if anomaly < -1.5:
                    found[region, r.crop, r.year, at] = r.yield_kg_ha, anomaly
    return found


def plain_baselines(rows):
    groups = {}
    for r in newest(rows):
        for key in (("region", r.region, ""), ("crop", "", r.crop), ("series", r.region, r.crop)):
            groups.setdefault(key, []).append(r.yield_kg_ha or 0.0)
    return groups


def check(spark, folder, work, files=None):
    rows = typed_rows(spark, folder).collect()
    got = stream_warning_alerts(spark, folder, f"{work}/alerts", files).collect()
    want = plain_alerts(rows)
    assert {(r.region, r.crop, r.year, r.reported_at): (r.yield_kg_ha, pytest.approx(r.yield_anomaly)) for r in got} == want
    assert len(got) == len(want)
    groups = plain_baselines(rows)
    sums = stream_yield_baselines(spark, folder, f"{work}/baselines", files).collect()
    assert len(sums) == len(groups)
    for r in sums:
        yields = groups[r.level, r.region, r.crop]
        assert r.rows == len(yields) and math.isclose(r.mean_yield, statistics.fmean(yields), rel_tol=1e-6, abs_tol=1e-6)
        if len(yields) == 1:
            assert r.yield_std is None
        else:
            assert abs(r.yield_std - statistics.stdev(yields)) <= 1e-6 * max(map(abs, yields)) + 1e-9
    return want


def test_alerts_and_baselines_of_the_panel(spark, sf_dir, tmp_path):
    assert check(spark, sf_dir, tmp_path)


def test_late_revised_and_repeated_releases_correct_the_results(spark, tmp_path):
    """Releases made up for the test arrive in random order over three runs."""
    draw = random.Random(5)
    rows = [
        (draw.choice(["A", "B "]), draw.choice(["X", "Y"]), 2000 + draw.randrange(6), "1", "1",
         draw.choice(["n/a", "0", "7.5", *map(str, range(90, 99))]), None, None,
         f"w{draw.randrange(3)}", i, datetime(2005 + draw.randrange(5), 1, 1), None)
        for i in range(90)
    ] + [("C", "X", 2001, "1", "1", "5", None, None, "w", i, datetime(2005, 1, 1 + i), None) for i in range(2)]
    draw.shuffle(rows)
    for start in (0, 30, 60):
        part = rows[start:start + 40]  # some rows arrive twice
        spark.createDataFrame(part, RAW_PANEL_SCHEMA).repartition(2).write.mode("append").parquet(
            str(tmp_path / "crop_panel.parquet"))
        found = check(spark, str(tmp_path), tmp_path / "work", files=1)
    assert found
