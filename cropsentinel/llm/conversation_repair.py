"""Find and repair faulty turns of chat conversations.

A conversation should hold user and assistant turns in alternation, ending with
the assistant, after at most one system turn.  Turns are taken in order of their
number (nulls first), then role, then text.  A null role or text is read as one
space; a null conversation id is an id of its own.  Columns other than
``conv_id``, ``turn``, ``role`` and ``text`` are ignored, so their names don't
matter.  An empty table gives empty results.

Only one letter a turn is gathered for each conversation, as much as its list of
edits holds.  Texts stay in rows: the edits are sent to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropsentinel.llm.edit_paths import cheapest_edits, edited_turns
from cropsentinel.session import materialize, ship_package

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: Initials of roles that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def judge_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its ``position`` in the conversation and its first ``fault``, if any.

    Faults: blank (no text), duplicate (role and text seen earlier) and truncated
    (the text doesn't end a sentence).
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    written = F.rtrim("text", F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    return rows.select(
        "*",
        F.row_number().over(order).alias("position"),
        F.when(written == "", "blank")
        .when(F.row_number().over(equal) > 1, "duplicate")
        .when(~F.substring(written, -1, 1).isin(*SENTENCE_ENDS), "truncated").alias("fault"),
        (before.isNotNull() & ~F.concat(before, initial).isin(*LEGAL_PAIRS)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )


def _letter() -> Column:
    """The turn as one character, as :func:`cheapest_edits` reads it."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cheapest_edits(turns) for turns in batch["turns"].to_pylist()]
        steps = [
            [{"source": source, "new_role": role} for source, role in edited_turns(turns, audit)]
            for turns, (_, audit) in zip(batch["turns"].to_pylist(), found)
        ]
        kind = pa.list_(pa.struct([("source", pa.int32()), ("new_role", pa.string())]))
        columns = [*batch.columns[:-1], pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(steps, kind)], [*batch.schema.names[:-1], "cost", "audit", "steps"]
        )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    The report counts missing turn numbers (``gaps``), faulty turns and illegal
    changes of role, and gives the edits (``audit``) with their ``cost``.  The
    repaired turns are ``conv_id, position, role, text``; an inserted one is empty.
    """
    ship_package(turns.sparkSession)
    judged = materialize(judge_turns(turns))
    count = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    count["illegal"] = F.count_if("illegal")
    count["gaps"] = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint")
    letters = F.transform(F.array_sort(F.collect_list(F.struct("position", _letter().alias("letter")))), lambda t: t["letter"])
    conversations = judged.groupBy("conv_id").agg(
        *[count[name].alias(name) for name in COUNTS], F.array_join(letters, "").alias("turns")
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in conversations.schema.fields[:-1])
    found = materialize(conversations.mapInArrow(
        _edits, f"{fields}, cost bigint, audit string, steps array<struct<source: int, new_role: string>>"
    ))
    steps = found.select("conv_id", F.posexplode("steps").alias("position", "step"))
    source = judged.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_source"), "role", "text")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("step.source") == F.col("_source"))
    repaired = steps.join(source, same, "left").select(
        "conv_id", "position", F.coalesce("step.new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return found.drop("steps"), repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    A digest reads its lines in order, so one task reads each conversation, as a
    stream that it never holds as a whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if current != (conv_id,):
                    if current:
                        yield row()
                    current, state = (conv_id,), hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
        if current:
            yield row()

    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report on each conversation with the digest of its repaired turns.

    ``conversations`` may list ids (``conv_id``) that must appear even without turns.
    """
    report, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "_conv")
    ids = (report if conversations is None else conversations).select(F.col("conv_id").alias("_id")).distinct()
    joined = ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").join(
        digests, F.col("_id").eqNullSafe(F.col("_conv")), "left"
    )
    return joined.select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (*COUNTS, "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
