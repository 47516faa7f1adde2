"""How sources of one language differ in their use of terms, by exact integer arithmetic.

Terms are never scored one by one.  Those with equal counts have equal scores,
so terms are counted by their pair of counts (a cell) and each cell is scored
once.  Cells are ranked by score, with the number of terms in them added up, and
only the cells that reach the list are expanded into terms.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.words import each_text, in_small_batches
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
# A task passes its counts on when it holds so many of them.
HELD_COUNTS = 200_000


def term_bytes() -> bytes:
    """Translation of UTF-8 bytes: ASCII letters in lower case, all else in ASCII to blanks."""
    return bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that hold it), for all terms."""

    def count(batches):
        table = term_bytes()
        occurrences, documents, held = {}, {}, 0

        def flush():
            rows = [(*group, term, n, documents[group][term]) for group, terms in occurrences.items() for term, n in terms.items()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))]
            columns[2] = columns[2].view(pa.string())
            return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(*map(each_text, batch.columns)):
                terms = text.translate(table).split()
                if not terms:
                    continue
                group = lang, source
                counts = occurrences.setdefault(group, Counter())
                held -= len(counts)
                counts.update(terms)
                documents.setdefault(group, Counter()).update(set(terms))
                held += len(counts)
                if held >= HELD_COUNTS:
                    yield flush()
                    occurrences, documents, held = {}, {}, 0
        if held:
            yield flush()

    found = in_small_batches(docs.select("lang", "source", F.col("text").cast("binary"))).mapInArrow(
        count, "lang string, source string, term string, n long, documents long"
    )
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: str, total: str) -> str:
    """SQL for a term's smoothed share in billionths, from 1; exact for any count."""
    return f"1 + (1000000000BD * ({count} + 1) div {total})"


def divergence(p: str, q: str) -> str:
    """SQL for the squared difference of two shares over the second, rounded down."""
    return f"({p} - {q}) * ({p} - {q}) div {q}"


def source_divergence(docs: DataFrame) -> DataFrame:
    """Divergence between the sources of each language in ``docs`` (text, lang, source).

    Returns lang, source, part, item, value and rank (from 1, by falling value,
    then by item).  Part ``pair`` has each other source of the language, part
    ``term`` the 200 terms that the source uses most beyond the language's share.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z in lower
    case; those in fewer than three documents of a language are left out.  Nulls
    are read as ''.  Repeated rows count as documents of their own.  A source
    without terms takes part with counts of zero.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = term_counts(docs)
    terms = _written(
        counts.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("n").alias("in_lang"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("by_source"),
        )
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents"),
        "kept-terms",
    )
    used = terms.select("lang", "term", "in_lang", F.inline("by_source"))
    # One cell for all terms of a source with the same counts in the source and in the language.
    cells = _written(used.groupBy("lang", "source", "n", "in_lang").agg(F.count("*").alias("terms")), "term-cells")
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_words"))
    words = cells.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms")).alias("words"))
    groups = (
        docs.select("lang", "source").distinct().join(langs, "lang", "left").join(words, ["lang", "source"], "left")
        .fillna(0, ["kept", "lang_words", "words"])
        .selectExpr("lang", "source", "kept", "kept + words as total", "kept + lang_words as lang_total")
    )
    groups = _written(groups, "source-totals")
    return _listed_terms(used, cells, groups).unionAll(_source_pairs(terms, cells, groups))


def _listed_terms(used: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    group = ["lang", "source"]
    scored = (
        cells.join(groups, group)
        .withColumns({"p": F.expr(share("n", "total")), "q": F.expr(share("in_lang", "lang_total"))})
        .where("p > q")
        .select(*group, "n", "in_lang", "terms", F.expr(divergence("p", "q")).alias("value"))
    )
    # Terms of higher values than a cell's; equal values are one step.
    values = scored.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    above = F.sum("terms").over(Window.partitionBy(*group).orderBy(F.desc("value"))) - F.col("terms")
    reached = values.withColumn("above", above).where(F.col("above") < LISTED_TERMS)
    listed = scored.drop("terms").join(reached.select(*group, "value", "above"), [*group, "value"])
    # Only terms of one value compete for its places.
    place = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    return (
        used.join(listed, [*group, "n", "in_lang"])
        .withColumn("place", place)
        .where(F.col("place") <= LISTED_TERMS)
        .withColumn("rank", (F.col("above") + F.col("place")).cast("int"))
        .where(F.col("rank") <= LISTED_TERMS)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def _source_pairs(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of the divergence over all kept terms, for each two sources of a language.

    With f(a, b) for counts a and b in the two sources, the sum over all terms is
    that of f(a, 0) - f(0, 0) over the one's terms, of f(0, b) - f(0, 0) over the
    other's, of f(a, b) - f(a, 0) - f(0, b) + f(0, 0) over the terms that both use,
    and f(0, 0) for every term.  So no term is looked at for a source without it.
    """
    ours = groups.withColumnRenamed("total", "total_p").drop("lang_total")
    theirs = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("total_q"))
    pairs = ours.join(theirs, "lang").where("source != item")
    alike = terms.groupBy("lang", "by_source").agg(F.count("*").alias("terms"))
    both = (
        alike.select("lang", "terms", "by_source", F.inline("by_source").alias("source", "a"))
        .select("lang", "terms", "source", "a", F.inline("by_source").alias("item", "b"))
        .where("source != item")
        .groupBy("lang", "source", "item", "a", "b")
        .agg(F.sum("terms").alias("terms"))
    )
    single = cells.groupBy("lang", "source", "n").agg(F.sum("terms").alias("terms"))

    def f(a: str, b: str) -> str:
        return f"cast({divergence(f'({share(a, 'total_p')})', f'({share(b, 'total_q')})')} as decimal(38, 0))"

    none = f("0", "0")
    parts = [
        (pairs.where("kept > 0").withColumn("terms", F.col("kept")), none),
        (pairs.join(single.withColumnRenamed("n", "a"), ["lang", "source"]), f"{f('a', '0')} - {none}"),
        (pairs.join(single.toDF("lang", "item", "b", "terms"), ["lang", "item"]), f"{f('0', 'b')} - {none}"),
        (pairs.join(both, ["lang", "source", "item"]), f"{f('a', 'b')} - {f('a', '0')} - {f('0', 'b')} + {none}"),
    ]
    keys = ["lang", "source", "item"]
    summed = pairs.select(*keys, F.lit(0).cast("decimal(38,0)").alias("value"))
    for rows, change in parts:
        amount = F.expr(f"cast(({change}) * terms as decimal(38, 0))")
        summed = summed.unionAll(rows.select(*keys, amount.alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (
        summed.groupBy(*keys)
        .agg(F.sum("value").cast("long").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    )
