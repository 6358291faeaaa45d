"""Suggested names against a comparison of every pair."""

import random

from cropsentinel.operators.names import _variants, closest_names
from cropsentinel.plans.names import suggest_known_names
from cropsentinel.plans.panel import current_panel


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(name, known, limit=2):
    distance, best = min((edits(name.lower(), k.lower()), k) for k in known)
    return (best, distance) if distance <= limit else (None, None)


def test_closest_names_equal_all_pairs(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("aAbé𝔸") for _ in range(draw.randrange(1, 7)))
    known, asked = {word() for _ in range(60)}, {word() for _ in range(200)} | {"a" * 40}
    got = closest_names(
        spark.createDataFrame([("region", n) for n in asked], "kind string, name string"),
        spark.createDataFrame([("region", k) for k in known] + [("crop", "zzz")], "kind string, known string"),
    ).collect()
    want = {name: closest(name, known) for name in asked}
    assert {r.name: (r.suggestion, r.distance) for r in got} == {n: w for n, w in want.items() if w[0]}


def test_names_of_requests_scenarios_and_boundaries(spark, sf_dir):
    panel = current_panel(spark, sf_dir).select("region", "crop").distinct().collect()
    known = {"region": {r.region for r in panel}, "crop": {r.crop for r in panel}}
    strip = lambda name: (name or "").strip(" \t ")
    counts = {}

    def count(kind, name, use):
        if strip(name) and strip(name) not in known[kind]:
            counts.setdefault((kind, strip(name)), [0, 0, 0])[use] += 1

    read = lambda table: spark.read.parquet(f"{sf_dir}/{table}.parquet")
    for use, rows in enumerate((read("risk_requests").distinct(), read("scenarios"))):
        for r in rows.select("region", "crop").collect():
            count("region", r.region, use)
            count("crop", r.crop, use)
    for r in read("boundary_collections").collect():
        for feature in r.features:
            if feature is not None:
                count("region", feature.properties.adm1_en, 2)
    got = suggest_known_names(spark, sf_dir).collect()
    assert len(got) == len(counts) > 0
    for r in got:
        assert [r.requests, r.scenarios, r.boundaries] == counts[r.kind, r.name]
        assert (r.suggestion, r.distance) == closest(r.name, known[r.kind])


def test_shorter_variants_are_made_without_a_shuffle(spark):
    variants = _variants(spark.createDataFrame([("Teff",), ("",)], "name string"), "name", 2)
    assert "Exchange" not in variants._jdf.queryExecution().toString()
    want = {"teff", "eff", "tff", "tef", "ff", "ef", "tf", "te"}
    assert sorted((r.name, r._variant) for r in variants.collect()) == [("", "")] + sorted(("Teff", v) for v in want)
