"""Find personal data in texts: by form, and by the words that usually stand before it.

Email addresses, IP addresses, card and phone numbers are found by their form.
They are seeds for a search that learns from context: words that stand before
many different known entities of one kind, and before little else, are patterns
of that kind; other identifiers behind good patterns are new entities, which may
bear out further patterns in the next round.  So a number written in an unusual
way is still found behind "phone:".

All of this is Spark SQL.  Texts are read once and never shuffled: only entities
and candidates, with the words before them, are.  A null text counts as empty,
null or repeated ids are rows of their own, and columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.session import materialize, table_path

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")

#: Forms of the four kinds.  Each starts where a run of its characters does, or behind the last match,
#: so that a long run is read once.  A card number's run must have 14 to 19 digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text holds none of that kind; looking for it first is much cheaper.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: What else may be an identifier: seven or more digits with separators, or a name at a host.
NUMBER = r"(?<![^\s:=(])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![^\s,;.)])"
AT_HOST = (
    r"(?<![^\s:=(])[^\s@:]{1,64}+(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9-]{1,63}+"
    r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}+){0,8}+"
)
#: Characters before an identifier in which its context is looked for.
CONTEXT = 60

#: A pattern stands before this many different known entities, and this share of what follows it is of its kind.
PATTERN_SUPPORT = 5
PATTERN_SHARE = 0.8
#: Patterns of an entity, taken together, must leave less doubt than this.
DOUBT = 0.25
ROUNDS = 3

_SLICE = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, however often and wherever the body uses it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(lengths: Column) -> Column:
    """For each entry the sum of those before it; slices keep the work nearly linear."""
    zero = F.lit(0).cast("bigint")

    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(zero), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))

    def within(slices: Column, starts: Column) -> Column:
        return F.flatten(F.transform(slices, lambda s, i: F.transform(
            F.array(F.element_at(starts, i + 1)), lambda start: F.transform(F.slice(running(s), F.lit(1), F.size(s)), lambda x: x + start)
        )[0]))

    slices = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(lengths) / _SLICE).cast("int")), lambda i: F.slice(lengths, i * _SLICE + 1, _SLICE)
    )
    return _let(slices, lambda parts: _let(
        running(F.transform(parts, lambda s: F.aggregate(s, zero, lambda acc, x: acc + x))), lambda starts: within(parts, starts)
    ))


_MATCHES = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right: ``start``, ``end``, ``value`` and the text just ``before``."""
    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: (F.length(p["between"]) + F.length(p["value"])).cast("bigint"))
        return _let(lengths, lambda known: F.zip_with(parts, _sums_before(known), lambda p, at: F.struct(
            (at + F.length(p["between"])).alias("start"),
            (at + F.length(p["between"]) + F.length(p["value"])).alias("end"),
            p["value"].alias("value"),
            F.substring(p["between"], -CONTEXT, CONTEXT).alias("before"),
        )))

    def located(values: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        pairs = F.zip_with(between, values, lambda b, v: F.struct(b.alias("between"), v.alias("value")))
        # Most texts hold no match: they need no second look.
        return F.when(F.size(values) > 0, _let(pairs, placed)).otherwise(F.array().cast(_MATCHES))

    return _let(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts twice."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda d: d != "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (i % 2 + 1))
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _is_address(value: Column) -> Column:
    parts = F.transform(F.split(value, "[.]"), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (p == "") | ((F.length(p) <= 3) & (F.left(p, F.lit(3)).try_cast("int") <= 255)))


_TESTS = {
    "email": lambda v: F.lit(True),
    "ip": _is_address,
    "card": _passes_luhn,
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _if_any(sign: str, found: Column) -> Column:
    return F.when(F.contains("text", F.lit(sign)), found).otherwise(F.array().cast(_MATCHES))


def _of_kind(place: int) -> Column:
    """The entities of one kind in ``text``."""
    kind = KINDS[place]
    found = _if_any(SIGNS[kind], matches(F.col("text"), PATTERNS[kind]))
    valid = F.filter(found, lambda m: _TESTS[kind](m["value"]))
    return F.transform(valid, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before")
    ))


def find_by_form(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entities`` (with ``kind``, its place in :data:`KINDS`) and ``candidates`` of each row."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        *[_of_kind(i).alias(kind) for i, kind in enumerate(KINDS)],
        F.concat(
            matches(F.col("text"), NUMBER),
            F.when(F.rlike("text", F.lit(r"@|[\[(]at[\])]")), matches(F.col("text"), AT_HOST)).otherwise(F.array().cast(_MATCHES)),
        ).alias("candidates"),
    )
    found = found.select("doc_id", F.sort_array(F.concat(*KINDS)).alias("entities"), "candidates")
    free = _let(F.col("entities"), lambda known: F.filter(
        "candidates", lambda c: ~F.exists(known, lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"]))
    ))
    return found.withColumn("candidates", free)


def _contexts(before: Column) -> Column:
    """The last word and the last two words before an identifier, in lower case with digits as 0."""
    words = F.regexp_replace(F.lower(before), "[0-9]", "0")
    last = [F.regexp_extract(words, pattern, 0) for pattern in (r"\S+\s*\z", r"\S+\s+\S+\s*\z")]
    return F.filter(F.array(*[F.regexp_replace(F.trim(w), r"\s+", " ") for w in last]), lambda w: w != "")


def learn_from_context(found: DataFrame) -> DataFrame:
    """New entities as (value, kind): candidates behind words that mostly precede one kind.

    Patterns and values form a graph.  A pattern is as good as the share of its
    values that are known to be of one kind; a value is accepted if all good
    patterns before it, taken as independent witnesses, leave little doubt.
    """
    def edges(column: str, kind: Column) -> DataFrame:
        spans = found.select(F.explode(column).alias("s")).select("s.value", kind.alias("kind"), F.explode(_contexts(F.col("s.before"))).alias("pattern"))
        return spans.distinct()

    seeds = edges("entities", F.col("s.kind"))
    open_edges = edges("candidates", F.lit(None).cast("int"))
    graph = materialize(seeds.unionByName(open_edges))
    accepted = graph.filter(F.lit(False)).select("value", "kind")
    for _ in range(ROUNDS):
        known = graph.join(accepted.withColumnRenamed("kind", "_new"), "value", "left").withColumn("kind", F.coalesce("kind", "_new"))
        sizes = known.groupBy("pattern").agg(
            F.count(F.lit(1)).alias("values"), *[F.count_if(F.col("kind") == i).alias(k) for i, k in enumerate(KINDS)]
        )
        most = F.greatest(*KINDS)
        kind = reduce(lambda e, i: e.when(F.col(KINDS[i]) == most, i), range(len(KINDS)), F.when(F.lit(False), -1))
        patterns = sizes.filter((most >= PATTERN_SUPPORT) & (most >= F.col("values") * PATTERN_SHARE)).select(
            "pattern", kind.alias("kind"), (1 - most / (F.col("values") + 1)).alias("doubt")
        )
        witnesses = graph.filter(F.col("kind").isNull()).select("value", "pattern").join(patterns, "pattern")
        scored = witnesses.groupBy("value", "kind").agg(F.exp(F.sum(F.log("doubt"))).alias("doubt"))
        best = scored.groupBy("value").agg(F.min(F.struct("doubt", "kind")).alias("_best"))
        accepted = materialize(
            best.filter(F.col("_best.doubt") < DOUBT).select("value", F.col("_best.kind").alias("kind"))
        )
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its spans found by ``form`` and by ``context``.

    Both are arrays of (start, kind, end) in code points, the end not included.
    """
    # The row numbers are written down with the rows, so they stay the same.
    found = materialize(find_by_form(docs).withColumn("_row", F.monotonically_increasing_id()))
    accepted = learn_from_context(found)
    candidates = found.select("_row", F.explode("candidates").alias("c")).select("_row", "c.value", "c.start", "c.end")
    new = candidates.join(accepted, "value").groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("context"))
    form = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")))
    return found.select("_row", "doc_id", form.alias("form")).join(new, "_row", "left").select(
        "doc_id", "form", F.coalesce("context", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("context")
    )


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")
    )), ",")


def _count(place: int) -> Column:
    return F.size(F.filter("form", lambda s: s["kind"] == place)).cast("bigint")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what has a known form, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select(
        "doc_id",
        *[_count(place).alias(f"n_{kind}") for place, kind in enumerate(KINDS)],
        F.sha2(written_spans(F.col("form")), 256).alias("base_sha256"),
        written_spans(F.sort_array(F.concat("form", "context"))).alias("spans"),
    )
