"""Column expressions that give Spark the text semantics of Python's ``str``.

Rules are written by people who think in Python string terms: ``strip()``
removes every Unicode white-space character, ``title()`` capitalises runs of
cased letters, a regex ``match`` is anchored at the first character only, and
``str(float)`` prints the shortest decimal that reads back.  Spark's built-ins
differ on every one of these points, so each helper here rebuilds the Python
meaning from JVM-side functions.  Nothing in this module calls back into
Python per row: every helper returns a ``Column`` that stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.isspace() accepts (and str.strip() removes):
# tab, LF, VT, FF, CR, the information separators U+001C-U+001F, space,
# NEL, NBSP, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and the
# ideographic space U+3000 -- 29 in all.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# The same characters as a Python string, for driver-side code and tests.
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# ... and as a Java regex character class of \uXXXX escapes.
WHITESPACE_CLASS = "[" + "".join(f"\\u{c:04X}" for c in WHITESPACE_CODEPOINTS) + "]"

_STRIP_PATTERN = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# Letters that have case (Unicode property Cased = Lu + Ll + Lt + Other_*case).
_CASED = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"
_RUNS_PATTERN = rf"({_CASED}+|[^\p{{IsUppercase}}\p{{IsLowercase}}\p{{IsTitlecase}}]+)"

# A decimal number as the fix step accepts it: optional sign, digits with an
# optional fraction (or a bare fraction) and an optional exponent, with white
# space around it.
_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE_CLASS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    rf"{WHITESPACE_CLASS}*\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cached(build):
    """Reuse the Column a helper built for the same input expression.

    Building the larger helpers takes hundreds of calls into the JVM; a run
    with several rules on one column would otherwise pay that for each rule.
    Cached Columns belong to the active SparkContext."""
    memo: dict = {}

    def wrapper(c: Column | str) -> Column:
        from pyspark import SparkContext

        key = (id(SparkContext._active_spark_context), str(_col(c)))
        if key not in memo:
            if len(memo) > 512:
                memo.clear()
            memo[key] = build(c)
        return memo[key]

    wrapper.__doc__ = build.__doc__
    wrapper.__name__ = build.__name__
    return wrapper


@_cached
def has_edge_ws(c: Column | str) -> Column:
    """True when the first or last character is white space -- exactly when
    stripping would change the text.  Two hash-set lookups, no regex."""
    c = _col(c)
    chars = list(WHITESPACE_CHARS)
    first = F.call_function("substr", c, F.lit(1), F.lit(1))
    last = F.call_function("substr", c, F.lit(-1), F.lit(1))
    return first.isin(chars) | last.isin(chars)


@_cached
def strip_ws(c: Column | str) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space.

    The regex runs only on texts that start or end with white space."""
    c = _col(c)
    return F.when(has_edge_ws(c), F.regexp_replace(c, _STRIP_PATTERN, "")).otherwise(c)


@_cached
def is_blank(c: Column | str) -> Column:
    """True for a non-null text that is empty after stripping white space."""
    c = _col(c)
    return (c == F.lit("")) | (has_edge_ws(c) & (F.regexp_replace(c, _STRIP_PATTERN, "") == F.lit("")))


@_cached
def title_case(c: Column | str) -> Column:
    """Python ``str.title()``: each run of cased letters gets an upper-case
    first letter and lower-case rest; every other character ends a run."""
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS_PATTERN), F.lit(1))

    def fix(run: Column) -> Column:
        return F.when(
            run.rlike(rf"\A{_CASED}"),
            F.concat(
                F.upper(F.call_function("substr", run, F.lit(1), F.lit(1))),
                F.lower(F.call_function("substr", run, F.lit(2))),
            ),
        ).otherwise(run)

    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, fix), "")
    )


# A text can differ from its title form only where a run of cased letters
# starts with a lower- or title-case letter, or continues with an upper- or
# title-case one.
_TITLE_SUSPECT = (
    rf"(?<!{_CASED})[\p{{IsLowercase}}\p{{IsTitlecase}}]"
    rf"|(?<={_CASED})[\p{{IsUppercase}}\p{{IsTitlecase}}]"
)


def differs_from_title(c: Column | str) -> Column:
    """``value != value.title()`` for non-null texts; the exact title form is
    built only for texts that a single regex marks as possibly different."""
    c = _col(c)
    return c.rlike(_TITLE_SUSPECT) & (c != title_case(c))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text reads as a decimal number (see ``_DECIMAL_PATTERN``)."""
    return F.coalesce(_col(c).rlike(_DECIMAL_PATTERN), F.lit(False))


def decimal_value(c: Column | str) -> Column:
    """The double value of a decimal text, null when it is not one."""
    c = _col(c)
    return F.when(is_decimal_text(c), strip_ws(c).try_cast("double"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column
    function), so that a large sub-expression used many times is not copied
    into every use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits_and_exponent(t: Column, mark: str) -> tuple[Column, Column]:
    """Split a number text ``[-]d.ddd[<mark>exp]`` into its significant digits
    (no leading or trailing zeros) and the decimal exponent of the first one."""
    mant = F.regexp_replace(F.substring_index(t, mark, 1), "-", "")
    has_exp = F.instr(t, F.lit(mark)) > 0
    ex = F.when(has_exp, F.substring_index(t, mark, -1).try_cast("int")).otherwise(F.lit(0))
    dot = F.instr(mant, F.lit("."))
    alld = F.regexp_replace(mant, "[.]", "")
    unlead = F.ltrim(alld, F.lit("0"))
    lz = F.length(alld) - F.length(unlead)
    return F.rtrim(unlead, F.lit("0")), ex + dot - F.lit(2) - lz


def _render_python_float(v: Column) -> Column:
    D, X, sign = v["d"], v["e"], v["sign"]
    nd = F.length(D)
    pos_big = F.concat(
        F.rpad(F.call_function("substr", D, F.lit(1), X + 1), X + 1, F.lit("0")),
        F.lit("."),
        F.when(nd > X + 1, F.call_function("substr", D, X + 2)).otherwise(F.lit("0")),
    )
    pos_small = F.concat(F.lit("0."), F.call_function("repeat", F.lit("0"), -X - 1), D)
    sci = F.concat(
        F.call_function("substr", D, F.lit(1), F.lit(1)),
        F.when(nd > 1, F.concat(F.lit("."), F.call_function("substr", D, F.lit(2)))).otherwise(
            F.lit("")
        ),
        F.when(X < 0, F.lit("e-")).otherwise(F.lit("e+")),
        F.when(F.abs(X) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(X).cast("string"),
    )
    body = F.when((X >= 0) & (X < 16), pos_big).when((X >= -4) & (X < 0), pos_small).otherwise(sci)
    return F.concat(sign, body)


def _shortest_digits(v: Column) -> Column:
    x, s, t16, t17 = v["x"], v["s"], v["t16"], v["t17"]
    d_java, e_java = _digits_and_exponent(s, "E")
    t = F.when(t16.try_cast("double") == F.abs(x), t16).otherwise(t17)
    d_fmt, e_fmt = _digits_and_exponent(t, "e")
    long_ = F.length(d_java) >= 16
    return F.struct(
        F.when(long_, d_fmt).otherwise(d_java).alias("d"),
        F.when(long_, e_fmt).otherwise(e_java).alias("e"),
        F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit("")).alias("sign"),
    )


@_cached
def py_float_text(c: Column | str) -> Column:
    """Python ``str(float)`` / ``repr(float)`` of a double column.

    The shortest decimal that reads back as the same double; whole numbers end
    in ``.0``; exponent form (sign and at least two digits) when the decimal
    exponent is below -4 or at least 16; ``nan``, ``inf`` and ``-inf``.

    Spark's own cast prints Java's ``Double.toString`` form, which switches to
    exponent form at 1e-3 and 1e7 and, on Java 17, sometimes gives one digit
    more than needed for 16- and 17-digit values.  The digits are taken from
    that text -- or, when it has 16 or more, from a correctly rounded 16- or
    17-digit ``%e`` text, the shorter one that reads back -- and re-rendered
    in Python's layout.
    """
    x = _col(c).cast("double")
    parts = F.struct(
        x.alias("x"),
        x.cast("string").alias("s"),
        F.format_string("%.15e", F.abs(x)).alias("t16"),
        F.format_string("%.16e", F.abs(x)).alias("t17"),
    )
    text = let(let(parts, _shortest_digits), _render_python_float)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(x == 0, F.when(x.cast("string").startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        .otherwise(text)
    )


_NAMED_GROUP = re.compile(r"\(\?P<([A-Za-z_][A-Za-z0-9_]*)>")
_NAMED_REF = re.compile(r"\(\?P=([A-Za-z_][A-Za-z0-9_]*)\)")


class RegexTranslationError(ValueError):
    """A rule's pattern cannot be expressed in Java's regex dialect."""


def java_match_pattern(pattern: str) -> str:
    """Translate a Python ``re.match`` pattern into a Java pattern for ``rlike``.

    ``re.match`` anchors at the first character only, so the pattern is wrapped
    as ``\\A(?:...)``.  Flag ``U`` gives Unicode ``\\w``, ``\\d``, ``\\s`` and
    case folding as in Python's str patterns; flag ``d`` makes ``$`` accept only
    ``\\n`` as the final line terminator, as Python does.  Python's named groups
    ``(?P<name>...)`` and back references ``(?P=name)`` are renamed to Java's
    syntax (Java names allow no underscore, so names are re-numbered).
    """
    names: dict[str, str] = {}

    def group(m: re.Match) -> str:
        names.setdefault(m.group(1), f"g{len(names) + 1}x")
        return f"(?<{names[m.group(1)]}>"

    def ref(m: re.Match) -> str:
        if m.group(1) not in names:
            raise RegexTranslationError(f"unknown group name in {pattern!r}")
        return rf"\k<{names[m.group(1)]}>"

    out = _NAMED_GROUP.sub(group, pattern)
    out = _NAMED_REF.sub(ref, out)
    if "(?P" in out:
        raise RegexTranslationError(f"unsupported Python-only syntax in {pattern!r}")
    try:
        re.compile(pattern)
    except re.error as e:
        raise RegexTranslationError(f"invalid pattern {pattern!r}: {e}") from e
    return rf"(?Ud)\A(?:{out})"


def matches_at_start(c: Column | str, pattern: str) -> Column:
    """Python ``bool(re.match(pattern, value))`` as a Column."""
    return _col(c).rlike(java_match_pattern(pattern))
