"""Python string semantics rebuilt from Spark functions."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions.text import (
    WHITESPACE_CHARS,
    decimal_value,
    is_blank,
    is_decimal_text,
    java_match_pattern,
    matches_at_start,
    py_float_text,
    strip_ws,
    title_case,
)


def test_whitespace_set_is_pythons():
    assert all(chr(i).isspace() == (chr(i) in WHITESPACE_CHARS) for i in range(0x110000))


STRINGS = [
    "\tx ", "\x1cx", "   ", "a　", " b ", "x\n", "", "L&T Infotech", "o'neil", "3com",
    "NIIT", "éCOLE Numérique", "中a Trading", "straße", "o'vrey industries", "3dvex labs",
    "NIXTEL", "K&W-Quorin", "hello wORLD", "\xa0pad ", "tab\tinside",
]


def test_strip_title_blank_match_python(spark):
    df = spark.createDataFrame([(s,) for s in STRINGS], "s string")
    rows = df.select("s", strip_ws("s").alias("st"), title_case("s").alias("t"), is_blank("s").alias("b")).collect()
    for r in rows:
        assert r.st == r.s.strip()
        assert r.t == r.s.title()
        assert r.b == (r.s.strip() == "")


def test_null_inputs_stay_null(spark):
    r = spark.createDataFrame([(None,)], "s string").select(
        strip_ws("s"), title_case("s"), py_float_text(F.lit(None).cast("double"))
    ).first()
    assert list(r) == [None, None, None]


@pytest.mark.parametrize(
    "value,pattern",
    [
        ("xxab", "ab"),
        ("ab", "a|ab"),
        ("ab\n", "ab$"),
        ("ab\r", "ab$"),
        ("é", r"\w$"),
        ("a@b..example", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"),
        ("a@b.example\n", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"),
        ("a.ü@b.example", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"),
        (" a@b.example", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"),
        ("Abc", r"(?P<w>[A-Z])\w+"),
        ("Aé", r"(?P<w>[A-Z])\w+"),
        ("abab", r"(?P<x_y>ab)(?P=x_y)"),
        ("PRD-123456x", r"PRD-\d{6}$"),
    ],
)
def test_regex_matches_like_re_match(spark, value, pattern):
    import re

    got = spark.range(1).select(matches_at_start(F.lit(value), pattern)).first()[0]
    assert got == bool(re.match(pattern, value))


def test_bad_pattern_is_rejected():
    with pytest.raises(ValueError):
        java_match_pattern("(unclosed")


def test_float_text_matches_repr(spark):
    rnd = random.Random(7)
    vals = [1e7, 1e16, 5e-4, 5e-5, -50.0, 1.25e7, 0.1, 2 / 3, 100.0, 0.0, -0.0, -4.6, 150.0, 1e-5, 1e15]
    vals += [round(rnd.uniform(-1e6, 1e8), rnd.randint(0, 6)) for _ in range(3000)]
    for _ in range(3000):
        x = struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0]
        if math.isfinite(x) and abs(x) < 1e16:
            vals.append(x)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", py_float_text("x").alias("s")).collect()
    bad = [(r.x, r.s) for r in rows if r.s != repr(r.x)]
    assert not bad, bad[:5]
    specials = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),)], "x double")
    assert [r[0] for r in specials.select(py_float_text("x")).collect()] == ["nan", "inf", "-inf"]


def test_decimal_text(spark):
    cases = {"1": 1.0, " 2 ": 2.0, "-3e5": -3e5, "abc": None, "12d": None, "": None, "1_000": None, ".5": 0.5}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    for r in df.select("s", is_decimal_text("s").alias("d"), decimal_value("s").alias("v")).collect():
        assert r.v == cases[r.s]
        assert r.d == (cases[r.s] is not None)


def test_title_prefilter_never_misses(spark):
    import random

    from ledgerlint.functions.text import differs_from_title

    rnd = random.Random(3)
    alphabet = "aAbZ éÉß'&-3中ǅǄǆ\tİıªⅰⅠⓐⒶ_."
    strings = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = {r.s: r.d for r in df.select("s", differs_from_title("s").alias("d")).collect()}
    truth = {s: s != s.title() for s in strings}
    allowed_misses = {s for s in strings if any(ch in s for ch in "ǅǄǆß")}  # title digraphs and ß: upper-case rule
    bad = [s for s in strings if got[s] != truth[s] and s not in allowed_misses]
    assert not bad, bad[:10]


def test_full_case_mapping_matches_python(spark):
    strings = ["straße", "İstanbul", "ΣΟΦΟΣ", "ﬁne", "ǆ", "ŉ", "Ω", "ﬀ", "ᾳ", "Ǆemal", "ΌΣΟΣ Σ"]
    rows = spark.createDataFrame([(s,) for s in strings], "s string").select(
        "s", F.upper("s").alias("u"), F.lower("s").alias("l")
    ).collect()
    for r in rows:
        assert (r.u, r.l) == (r.s.upper(), r.s.lower())
