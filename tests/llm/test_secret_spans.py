"""All credentials here are made up for the tests."""

import hashlib
import math
import random
import re

from cropsentinel.llm import secret_spans as secrets

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2


def plain_base(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        text, re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(x[2] for x in sorted(found))


def test_fixed_forms_and_digests(spark):
    texts = [None, "", f"é🙂 Token = '{HEX}' and {KEY}.", "secret=token:xyzabcdef", "password: abc", f"{KEY[:19]} {HEX[:23]}",
             "API_KEY=" + "z9" * 50_000, "paſsword=abcdefgh", f"x{HEX}g{HEX}", "passwd  :  'aaaaaa' SECRET=bbbbbb"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = secrets.scan_secrets(docs)
    for row in found.collect():
        base = ",".join(f"{x.kind}:{x.start}:{x.end}" for x in row.found if x.base)
        assert base == plain_base(texts[row.doc_id]), texts[row.doc_id]


def test_query_joins_spans(spark, tmp_path):
    text = f"token={HEX} pwd: 'k#9Zq!x2Lw@7'"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 0, 1)
    assert rows[1].spans == "assign:0:38,hex:6:38,guess:45:57"
    assert rows[1].base_sha256 == hashlib.sha256(b"assign:0:38,hex:6:38").hexdigest()
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_cheapest_way_equals_trying_all_ways():
    def cheapest(value):
        known, each = secrets.parts(value), secrets.character_bits(value)

        def best(start, forced):
            if start == len(value):
                return 0.0
            join = secrets.JOIN_BITS * (start > 0)
            ways = [each + (0 if forced else join) + best(start + 1, True)]
            ways += [bits + join + best(end, False) for s, end, bits in known if s == start]
            return min(ways)

        return best(0, False)

    for value in ("password1", "qwerty2019", "aaaaaaa", "Summer-2021-12-31", "xK9#vQ2!pL", "abcabcabc12", "letmein"):
        assert math.isclose(secrets.guess_bits(value), cheapest(value)), value


def test_only_values_that_are_hard_to_guess_are_added():
    added = lambda text: [k for _, k, _ in secrets.find_secrets(text)[1]]
    assert added("pwd = T7#kq9!Zm2@x") == ["guess"]
    assert added("password: 'p@X9!vv#81Qz'") == ["guess"]
    assert added("pwd = password123") == added("pwd: changeme2020") == added("passphrase: ordinary") == []
    assert added("the ordinary text T7#kq9!Zm2@x") == []


def test_values_are_found_to_their_end():
    found = lambda text: [(k, text[s:e]) for s, k, e in secrets.find_secrets(text)[1]]
    assert found('password = "hunter22!Zm2@x"') == [("assign", 'password = "hunter22'), ("guess", "hunter22!Zm2@x")]
    assert found('passphrase: "correct horse battery staple"') == [("guess", "correct horse battery staple")]
    assert found("password: 'correct horse battery staple'") == [
        ("assign", "password: 'correct"), ("guess", "correct horse battery staple")]
    assert found(f"(token={HEX}), then") == [("assign", f"token={HEX}"), ("hex", HEX)]
    assert found('passphrase: "your password here"') == []
    assert found('pwd: "pwd: T7#kq9!Zm2@x" and pwd: "none" or pwd: T7#kq9!Zm2@x')[-1] == ("guess", "T7#kq9!Zm2@x")


def test_many_contexts_are_searched_in_reasonable_time():
    for text in ("token=" * 20_000, 'pwd: "' * 20_000, "pwd: 'x y z' " * 10_000, "password=ab!cdefgh " * 10_000):
        secrets.find_secrets(text)


def test_very_long_values_are_searched_in_reasonable_time():
    """The value is made up for the test: one long run without vowels."""
    value = "".join(random.Random(1).choices("bcdfghjklmnpqrstvwxz", k=100_000))
    assert secrets.find_secrets(f"pwd: {value}") == ([], [(5, "guess", 100_005)])
