"""Find credentials in texts: by form, and by how hard a value is to guess.

Three forms are searched for directly: assignments to credential names, access
key ids and long hexadecimal strings.  Further values that stand in a
credential context, such as ``pwd: ...`` or ``password = "..."`` with
punctuation or blanks inside, are split into the cheapest sequence of words, dates,
repeats, keyboard walks and brute-force stretches.  The value counts as a
secret if even that sequence takes many guesses.  Where a span of fixed form
covers only a part of such a value, the whole value is a span as well.

Spans are (kind, start, end) in characters, end exclusive.  A null or empty
text has none.  Repeated rows are searched alike; columns besides the id and
the text are not read.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.llm.batches import map_columns
from cropsentinel.session import table_path

KINDS = ("assign", "access", "hex", "guess")
#: Values that need fewer guesses, as a power of two, are placeholders and words.
SECRET_BITS = 30.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_MORE_NAMES = ("pwd", "passphrase", "credential", "private_key", "access_key", "auth_key")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|auth|access|private)[_-]?key)["']?"""
    r"""\x20*[:=]\x20*(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|([!-~]{6,}))""", re.I | re.A
)
#: What can follow a value without quotes and belong to the text around it.
_CLOSING = "\"'`,.;:)]}>"

#: Words that people choose for passwords, the most common first.
COMMON_WORDS = (
    "password qwerty letmein dragon monkey master login welcome admin sunshine princess football baseball shadow "
    "superman secret iloveyou trustno love hello freedom whatever changeme default example test user guest root "
    "summer winter spring autumn pass word token null none true false your here"
).split()
#: Rows of a keyboard, and the orders that people count in.
WALKS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz",
         "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm")

_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
_DATE = re.compile(r"(?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])|"
                   r"(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Bits of an unknown word of ordinary spelling, of each further part, and of a character by brute force.
WORD_BITS, JOIN_BITS = 17.0, 2.0
#: Bits of the blanks between two words.
BLANK_BITS = 1.0
_NEXT_TO = {a + b for walk in WALKS for a, b in [*zip(walk, walk[1:]), *zip(walk[1:], walk)]}


def character_bits(value: str) -> float:
    """Bits of one character of ``value`` by brute force: the kinds of characters that it uses."""
    size = sum(n for n, kind in ((10, "[0-9]"), (26, "[a-z]"), (26, "[A-Z]"), (33, "[^0-9a-zA-Z]")) if re.search(kind, value))
    return math.log2(max(size, 2))


def parts(value: str) -> list[tuple[int, int, float]]:
    """Stretches (start, end, bits) of ``value`` that are cheaper than brute force."""
    found = []
    low = value.lower()
    longest = max(map(len, COMMON_WORDS))
    for start in range(len(value)):
        for end in range(start + 3, min(len(value), start + longest) + 1):
            rank = _RANK.get(low[start:end])
            if rank:
                upper = value[start:end] != low[start:end]
                found.append((start, end, math.log2(rank + 1) + upper))
    for m in _DATE.finditer(value):
        found.append((m.start(), m.end(), math.log2(130 if m.end() - m.start() == 4 else 130 * 365)))
    for m in _NAME.finditer(value):
        if 3 <= m.end() - m.start() <= 12 and re.search("(?i)[aeiouy]", m[0][1:]) and not re.search("(?i)[^aeiouy]{5}", m[0]):
            found.append((m.start(), m.end(), WORD_BITS))
    found += [(m.start(), m.end(), BLANK_BITS) for m in re.finditer(r"\s+", value)]
    for m in re.finditer(r"(.{1,8}?)\1+", value, re.S):
        if m.end() - m.start() >= 3:
            times = (m.end() - m.start()) // len(m[1])
            found.append((m.start(), m.end(), len(m[1]) * character_bits(m[1]) + math.log2(times)))
    start = 0
    for end in range(1, len(value) + 1):
        if end == len(value) or low[end - 1:end + 1] not in _NEXT_TO:
            if end - start >= 3:
                found.append((start, end, math.log2(47 * 4 * (end - start))))
            start = end
    return found


def guess_bits(value: str) -> float:
    """Bits of the cheapest way to put ``value`` together from :func:`parts` and brute force."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, bits in parts(value):
        ending.setdefault(end, []).append((start, bits))
    each = character_bits(value)
    # Cheapest way to each place, ending in a part and ending in brute force.
    by_part, by_force = [0.0], [math.inf]
    for end in range(1, len(value) + 1):
        before = end - 1
        by_force.append(each + min(by_force[before], by_part[before] + JOIN_BITS * (before > 0)))
        by_part.append(min(
            (bits + min(by_part[s], by_force[s]) + JOIN_BITS * (s > 0) for s, bits in ending.get(end, ())),
            default=math.inf,
        ))
    return min(by_part[-1], by_force[-1])


def base_spans(text: str, low: str) -> list[tuple[int, str, int]]:
    """Credentials of a fixed form as (start, kind, end); ``low`` is the text in lower case."""
    spans = []
    if any(name in low for name in _ASSIGN_NAMES):
        spans += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return spans


def find_secrets(text: str | None, secret_bits: float = SECRET_BITS) -> tuple[list, list]:
    """The spans of fixed form, and all spans, each ordered by start and kind."""
    text = text or ""
    low = text.lower()
    order = lambda span: (span[0], KINDS.index(span[1]))
    base = sorted(base_spans(text, low), key=order)
    found = list(base)
    if any(name in low for name in _ASSIGN_NAMES + _MORE_NAMES) or "-key" in low or "authkey" in low or "accesskey" in low:
        place = 0
        while m := _CONTEXT.search(text, place):
            start, end = m.span(m.lastindex)
            place = end
            least = start + len(m[3].rstrip(_CLOSING)) if m[3] else end
            if any(s <= start and least <= e for s, _, e in base):
                continue
            if guess_bits(text[start:end]) >= secret_bits:
                found.append((start, "guess", end))
            else:
                # A value that is easy to guess can still hold another context.
                place = start
    return base, sorted(found, key=order)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 secret_bits: float = SECRET_BITS) -> DataFrame:
    """One row per document: doc_id and ``found``, its spans as (kind, start, end, base)."""
    pairs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def start():
        def scan(ids, texts):
            found = []
            for text in texts:
                base, spans = find_secrets(text, secret_bits)
                found.append([{"kind": k, "start": s, "end": e, "base": k != "guess"} for s, k, e in spans])
            return [ids, found]
        return scan

    return map_columns(pairs, start, "doc_id long, found array<struct<kind: string, start: long, end: long, base: boolean>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the credentials in all documents."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    name = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    number = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, name), ",")
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(F.filter("found", lambda x: x["base"])), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
