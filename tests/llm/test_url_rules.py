import duckdb

from cropsentinel.llm import url_rules


def test_longest_rule_decides_for_hosts_and_subdomains(spark):
    urls = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "https://www.Example.NET/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://b.org/fr//" + "x/" * 5000: ("b.org", "/fr//" + "x/" * 5000, "org/fr/", "allow"),
        "redirect?to=http://a.net/y#z": ("a.net", "/y", "net/", "block"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, "clash") for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.CRAWL_RULES), "page_id").collect()
    want = [(i, *urls[u]) for i, u, _ in rows]
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])


def test_rules_may_end_inside_a_directory_name(spark):
    rules = url_rules.rule_table(spark, [("block", "a.b", "/x/ab"), ("allow", "a.b", "/x/abc/")])
    pages = spark.createDataFrame([(1, "s://a.b/x/abd"), (2, "s://a.b/x/abc/"), (3, "s://a.b/x/a")], "id int, url string")
    got = {r.id: r.rule for r in url_rules.judge_urls(pages, rules, "id").collect()}
    assert got == {1: "a.b/x/ab", 2: "a.b/x/abc/", 3: None}


def test_empty_inputs(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    rules = url_rules.rule_table(spark, url_rules.CRAWL_RULES)
    assert url_rules.judge_urls(none, rules, "page_id").count() == 0
    one = spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string")
    assert url_rules.judge_urls(one, rules.limit(0), "page_id").first().verdict == "allow"


def test_matches_sql_on_pages(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{sf_dir}/pages.parquet'")
    want = con.execute(url_rules.PAGE_URL_VERDICTS_SQL).fetchall()
    assert sorted(map(tuple, url_rules.page_url_verdicts(spark, sf_dir).collect())) == sorted(want)
