import duckdb
import pytest

from cropsentinel.llm import exact_duplicates as dup


def test_groups_equal_texts_and_keeps_the_largest_id(spark):
    rows = [(1, "a b"), (2, "a b"), (3, "a b "), (4, None), (5, ""), (6, "x" * 200_000), (7, "x" * 200_000), (8, "A b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text as digest", "1 as group_size")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in dup.duplicate_groups(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                   6: (7, 2, False), 7: (7, 2, True), 8: (8, 1, True)}
    assert sorted(r.doc_id for r in dup.drop_exact_copies(docs).collect()) == [2, 3, 5, 7, 8]
    assert dup.drop_exact_copies(docs).columns == docs.columns


def test_rows_delivered_twice_leave_one(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (2, "a", "x"), (2, "b", "y"), (3, None, "x"), (3, "", "x"), (None, "c", "x"),
            (None, "c", "x"), (None, "d", "x"), (None, "a", "x")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string")
    got = [(r.doc_id, r.text or "", r.source) for r in dup.drop_exact_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(2, "a", "x"), (2, "b", "y"), (3, "", "x"), (None, "c", "x"), (None, "d", "x")], key=str)


@pytest.mark.parametrize("support", [0.0005, 0.01, 0.4])
def test_frequent_and_ordinary_texts_agree(spark, support):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'hot', cast(id % 700 as string)) as text")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in dup.duplicate_groups(docs, support=support).collect()}
    groups = {}
    for i in range(3000):
        groups.setdefault("hot" if i % 3 == 0 else str(i % 700), []).append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dup.duplicate_groups(docs).count() == 0
    assert dup.drop_exact_copies(docs).count() == 0


def test_matches_sql_on_documents(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf_dir}/documents.parquet'")
    want = con.execute(dup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, dup.exact_duplicates(spark, sf_dir).collect())) == sorted(want)
