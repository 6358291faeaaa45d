from cropsentinel.operators.lookup import fallback_donors, nearest_year

# Made-up history keys for the test.
HISTORY = [("A", "X", 2001), ("A", "X", 2002), ("A", "X", 2004), ("A", "X", 2005), ("A", "Y", 2002), ("B", "X", 2002)]


def test_nearest_year_ties_go_to_the_earlier_year(spark):
    hist = spark.createDataFrame(HISTORY, "region string, crop string, year int")
    keys = spark.createDataFrame([("A", "X", 2003), ("A", "X", 2030), ("A", "X", 1900)], "region string, crop string, year int")
    got = {r.year: r.donor_year for r in nearest_year(keys, hist, ["region", "crop"]).collect()}
    assert got == {2003: 2002, 2030: 2005, 1900: 2001}


def test_fallback_tiers(spark):
    hist = spark.createDataFrame(HISTORY, "region string, crop string, year int")
    keys = spark.createDataFrame([("B", "Y", 2002), ("C", "X", 2004), ("A", "X", 2003)], "region string, crop string, year int")
    got = {(r.region, r.crop): (r.match_tier, r.donor_region, r.donor_crop, r.donor_year) for r in fallback_donors(keys, hist).collect()}
    assert got[("B", "Y")] == ("region", "B", "X", 2002)
    assert got[("C", "X")] == ("table", "A", "X", 2004)
    assert got[("A", "X")] == ("series", "A", "X", 2002)
