"""Document fingerprints that can be subtracted to find the changed paragraphs.

A text is cut into paragraphs of about equal length.  Where one ends is decided by
the two words there alone, so that an edit changes only the paragraphs it touches,
wherever it lies.  Each paragraph's digest is added to one cell in each of three tables: a count, the exclusive-or of the
digests and the exclusive-or of their checks.  Subtracting two documents' cells
cancels what they share.  A cell left with a single digest gives it away; taking
that digest out of its other cells frees more of them, until all differing
paragraphs are known.  Where that stops early, the pair is done again with
larger tables.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.session import new_work_dir

# Average length of a paragraph: one in so many pairs of words ends it.
PARAGRAPH_WORDS = 16
# Every step frees cells of one of the three tables; what is left after them is retried.
PEELING_STEPS = 7


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; white space does not matter."""
    words = F.split(text, r"\s+")
    before = F.concat(F.array(F.lit("")), words)
    last = lambda previous, word: F.pmod(F.xxhash64(previous, word), F.lit(PARAGRAPH_WORDS)) == 0
    marked = F.zip_with(words, before, lambda word, previous: F.when(last(previous, word), F.concat(word, F.lit("\n"))).otherwise(word))
    paragraphs = F.transform(F.split(F.array_join(marked, " "), "\n"), lambda p: F.trim(p))
    return F.array_distinct(F.transform(F.filter(paragraphs, lambda p: p != ""), lambda p: F.xxhash64(p)))


def _cells(digests: Column, sign: int, width: Column) -> Column:
    """One entry per digest and table: the cell's number and what is added there."""

    def entries(d):
        return F.array(*[_entry(d, F.lit(sign), width, table) for table in range(3)])

    return F.flatten(F.transform(digests, entries))


def _cell(digest: Column, width: Column, table: int) -> Column:
    return (F.pmod(F.xxhash64(digest, F.lit(table)), width) + table * width).cast("long")


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check")).bitwiseAND(F.lit(0xFFFFFFFF))


def _entry(digest: Column, count: Column, width: Column, table: int) -> Column:
    return F.struct(
        _cell(digest, width, table).alias("cell"),
        F.lit(0).cast("long").alias("found"),
        count.cast("long").alias("count"),
        digest.alias("digest"),
        _check(digest).alias("check"),
    )


def _summed(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Cells from their entries; cells in which nothing is left go."""
    return (
        entries.groupBy(*keys, "width", "cell", "found")
        .agg(F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
        .where("count != 0 or digest != 0 or check != 0")
    )


def _peeled(cells: DataFrame, keys: list[str], table: int) -> DataFrame:
    """Take the digests that stand alone in a cell of one table out of all their cells.

    A digest has one cell in each table, so none is taken out twice.  It is
    kept in a row of its own (cell -1, found = the digest).
    """
    d, n = F.col("digest"), F.col("count")
    alone = (
        (F.floor(F.col("cell") / F.col("width")) == table)
        & (F.abs(n) == 1)
        & (F.col("check") == _check(d))
        & (F.col("cell") == _cell(d, F.col("width"), table))
    )
    others = [_entry(d, -n, F.col("width"), t) for t in range(3) if t != table]
    found = F.struct(
        F.lit(-1).cast("long").alias("cell"),
        d.alias("found"),
        n.alias("count"),
        F.lit(0).cast("long").alias("digest"),
        F.lit(0).cast("long").alias("check"),
    )
    same = F.struct("cell", "found", "count", "digest", "check")
    rows = cells.select(
        *keys, "width", F.explode(F.when(alone, F.array(found, *others)).otherwise(F.array(same))).alias("e")
    ).select(*keys, "width", "e.*")
    return _summed(rows, keys)


def differing_paragraphs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Digests in which two paragraph sets differ, found by peeling their subtracted cells.

    ``pairs`` has ``keys`` (a unique, non-null key, partitioned by its first
    column), ``ours`` and ``theirs`` (digest arrays) and ``width`` (cells per
    table).  Returns per pair ``keys``, ``found`` (digest, +1 if only ours has
    it or -1) as an array, and ``stuck``, true if cells were left over.
    """
    entries = pairs.select(
        *keys,
        "width",
        F.explode(F.concat(_cells(F.col("ours"), 1, F.col("width")), _cells(F.col("theirs"), -1, F.col("width")))).alias("e"),
    ).select(*keys, "width", "e.*")
    cells = reduce(lambda c, step: _peeled(c, keys, step % 3), range(PEELING_STEPS), _summed(entries, keys))
    return cells.groupBy(*keys).agg(
        F.collect_list(F.when(F.col("cell") == -1, F.struct(F.col("found").alias("digest"), F.col("count").alias("side")))).alias(
            "found"
        ),
        F.max(F.col("cell") >= 0).alias("stuck"),
    )


def likeness(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Shared share of all paragraphs of each pair, 0 to 1 (1 for two empty sets).

    Columns as for ``differing_paragraphs``, without ``width``.  Pairs whose
    cells do not peel completely are retried with tables twice as wide.
    """
    spark = pairs.sparkSession
    total = F.size("ours") + F.size("theirs")
    todo, factor, done = pairs, 1, []
    while True:
        sized = todo.withColumn("width", (total * factor + 3).cast("long"))
        result = differing_paragraphs(sized, keys).select(*keys, "stuck", F.size("found").alias("differing"))
        path = new_work_dir(spark, "peeled")
        result.write.parquet(path)
        result = spark.read.parquet(path)
        done.append(result.where("not stuck"))
        stuck = result.where("stuck").select(*keys)
        if stuck.isEmpty():
            break
        todo, factor = pairs.join(stuck, keys), factor * 2
    differing = F.coalesce(F.col("differing"), F.lit(0))  # nothing differs: no cell is left
    return (
        pairs.select(*keys, total.alias("total"))
        .join(reduce(DataFrame.unionAll, done), keys, "left")
        .select(*keys, F.when(F.col("total") == 0, 1.0).otherwise((F.col("total") - differing) / (F.col("total") + differing)).alias("likeness"))
    )


def fingerprints(sets: DataFrame, keys: list[str]) -> DataFrame:
    """The cells of each digest set as text: ``cell:count:digest:check`` in hexadecimal, by cell.

    ``sets`` has ``keys`` and ``digests``.  The number of cells depends on the
    set alone, so equal texts have equal fingerprints.
    """
    entries = sets.select(
        *keys,
        F.size("digests").cast("long").alias("width"),
        F.explode(_cells(F.col("digests"), 1, F.size("digests").cast("long"))).alias("e"),
    ).select(*keys, "width", "e.*")
    cell = F.concat_ws(":", F.hex("cell"), F.hex("count"), F.hex("digest"), F.hex("check"))
    return (
        _summed(entries, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("cell", cell.alias("text")))).alias("cells"))
        .select(*keys, F.concat_ws(" ", "cells.text").alias("fingerprint"))
    )


def with_next_text(docs: DataFrame, sections: int) -> DataFrame:
    """Add ``next``, the row after each row by ascending doc_id; after the last comes the first.

    Ids are cut into sections of about equal row counts, and the first row of
    every section also visits the section before it, so the text is moved once.
    """
    steps = [i / sections for i in range(1, sections)]
    bounds = sorted(set(docs.approxQuantile("doc_id", steps, 0.25 / sections))) if sections > 1 else []
    section = F.size(F.filter(F.array(*[F.lit(int(b)).cast("long") for b in bounds]), lambda b: b <= F.col("doc_id")))
    section = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(section)
    firsts = docs.groupBy(section.alias("section")).agg(F.min("doc_id").alias("first")).orderBy("section").collect()
    # By section: its first id, and the section before it that this row visits.
    first, before = [None] * (len(bounds) + 1), [None] * (len(bounds) + 1)
    for i, r in enumerate(firsts):
        first[r.section], before[r.section] = r.first, firsts[i - 1].section
    at_section = lambda values, kind: F.get(F.array(*[F.lit(v).cast(kind) for v in values]), section)
    visits = F.when(F.col("doc_id") == at_section(first, "long"), at_section(before, "int"))
    guest = F.struct(visits.alias("section"), F.lit(1).alias("guest"))
    home = F.struct(section.alias("section"), F.lit(0).alias("guest"))
    order = Window.partitionBy("section").orderBy("guest", "doc_id", F.xxhash64("text"))
    row = F.struct(*[F.col(c) for c in docs.columns])
    return (
        docs.withColumn("at", F.explode(F.when(visits.isNotNull(), F.array(home, guest)).otherwise(F.array(home))))
        .select(*docs.columns, "at.*")
        .withColumn("next", F.lead(row).over(order))
        .where("guest = 0")
        .drop("guest", "section")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edit replaces the last quarter of a text by as many characters from
    the start of the next document (or all it has).  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    how like the document is to its edited version and to the next document.

    Null texts are empty; an empty text has an empty fingerprint, and two empty
    texts are alike.  Repeated rows are compared like any others.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_text(texts, min(2 * partitions, 1000)).withColumn("n_chars", F.char_length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), F.substring(F.col("next.text"), F.lit(1), quarter)
    )
    path = new_work_dir(spark, "paragraphs")
    pairs.withColumn("edited", edited).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("ours"),
        paragraph_digests(F.col("edited")).alias("edited"),
        paragraph_digests(F.col("next.text")).alias("following"),
    ).write.parquet(path)
    rows = spark.read.parquet(path).repartition(partitions, "row")

    versions = rows.select(
        "row", "ours", F.explode(F.array(F.struct(F.lit("edited").alias("version"), F.col("edited").alias("theirs")), F.struct(F.lit("next").alias("version"), F.col("following").alias("theirs")))).alias("v")
    ).select("row", "v.version", "ours", "v.theirs")
    near = (
        likeness(versions, ["row", "version"])
        .groupBy("row")
        .agg(
            F.max(F.when(F.col("version") == "edited", F.col("likeness"))).alias("near_edited"),
            F.max(F.when(F.col("version") == "next", F.col("likeness"))).alias("near_next"),
        )
    )
    sets = rows.select(
        "row", F.explode(F.create_map(F.lit("ours"), F.col("ours"), F.lit("edited"), F.col("edited"))).alias("version", "digests")
    )
    prints = (
        fingerprints(sets, ["row", "version"])
        .groupBy("row")
        .agg(
            F.max(F.when(F.col("version") == "ours", F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("version") == "edited", F.col("fingerprint"))).alias("edited_fingerprint"),
        )
    )
    return (
        rows.select("row", "doc_id", "n_chars", "edited_sha256")
        .join(near, "row", "left")
        .join(prints, "row", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
            F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
            "near_edited",
            "near_next",
        )
    )
