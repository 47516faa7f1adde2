"""Identify a text's language with piece unigrams, summed over all segmentations.

Every language gives each piece of a fixed public vocabulary a probability.  A
word's probability is the sum over all ways to cut it into pieces, computed by
a forward pass; a text's is the product over its words.  The probabilities are
learned by expectation-maximisation over the same segmentations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlint.functions.shipping import ship_by_value
from ledgerlint.llm.words import WordRows, each_text, in_small_batches, summed_rows
from ledgerlint.session import new_work_dir

ship_by_value(__name__)

UNDETERMINED = "und"
WORD_START = "▁"
# Marks that say nothing about the language stand outside the words.
MARKS = ".,;:!?|"
# Longer words are cut: a product of more probabilities could become too small for a number.
MOST_CHARACTERS = 40
# Probability of a character that is no piece; the rarest a piece may be.
FLOOR = 1e-7
BASE = 0x9E3779B97F4A7C15
# Words of all languages that are segmented at a time while learning.
COUNTED_WORDS = 100_000


def read_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64) + np.uint64(1)


def _hash_columns(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of all prefixes, so that any substring's hash takes two of them."""
    sums = [np.zeros(len(codes), np.uint64)]
    for i in range(codes.shape[1]):
        sums.append(sums[-1] * np.uint64(BASE) + codes[:, i])
    return sums


class Segmenter:
    """Finds vocabulary pieces in words and sums over segmentations, many words at a time."""

    def __init__(self, pieces: list[str]):
        pieces = sorted({p.lower() for p in pieces if p and len(p.lower()) == len(p)})
        hashes = np.zeros(len(pieces), np.uint64)
        lengths = np.array([len(p) for p in pieces])
        self.longest = int(lengths.max(initial=1))
        for n in range(1, self.longest + 1):
            at = np.flatnonzero(lengths == n)
            if len(at):
                hashes[at] = _hash_columns(_codes([pieces[i] for i in at], n))[n]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        # Two more rows of probabilities: an unknown character, and no piece at all.
        self.unknown, self.none = len(pieces), len(pieces) + 1
        self.powers = [np.uint64(pow(BASE, n, 1 << 64)) for n in range(self.longest + 1)]

    def _found(self, sums, i: int, j: int) -> np.ndarray:
        """Piece number of characters i to j of each word."""
        h = sums[j] - sums[i] * self.powers[j - i]
        at = np.searchsorted(self.hashes, h)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == h, at, self.unknown if j == i + 1 else self.none)

    def _by_length(self, words: list[str]):
        """Words with their start mark, in groups of one length; long words are cut."""
        groups: dict[int, tuple[list[str], list[int]]] = {}
        for k, word in enumerate(words):
            word = WORD_START + word
            for i in range(0, len(word), MOST_CHARACTERS):
                part = word[i : i + MOST_CHARACTERS]
                texts, owners = groups.setdefault(len(part), ([], []))
                texts.append(part)
                owners.append(k)
        for n, (texts, owners) in groups.items():
            yield n, _hash_columns(_codes(texts, n)), np.array(owners)

    def log_likelihood(self, words: list[str], probabilities: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language (words x languages)."""
        out = np.zeros((len(words), probabilities.shape[1]))
        for n, sums, owners in self._by_length(words):
            forward = [np.ones((len(owners), probabilities.shape[1]))]
            for j in range(1, n + 1):
                starts = range(max(0, j - self.longest), j)
                forward.append(sum(forward[i] * probabilities[self._found(sums, i, j)] for i in starts))
            np.add.at(out, owners, np.log(forward[n]))
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        """How often each piece is used in words of one language, over all segmentations."""
        counts = np.zeros(len(probabilities))
        for n, sums, owners in self._by_length(words):
            used, shares = [], []
            found = {(i, j): self._found(sums, i, j) for j in range(1, n + 1) for i in range(max(0, j - self.longest), j)}
            forward, backward = [np.ones(len(owners))], {n: np.ones(len(owners))}
            for j in range(1, n + 1):
                forward.append(sum(forward[i] * probabilities[found[i, j]] for i in range(max(0, j - self.longest), j)))
            for i in range(n - 1, -1, -1):
                ends = range(i + 1, min(n, i + self.longest) + 1)
                backward[i] = sum(backward[j] * probabilities[found[i, j]] for j in ends)
            for (i, j), pieces in found.items():
                at = np.flatnonzero(pieces != self.none)
                used.append(pieces[at])
                share = forward[i][at] * probabilities[pieces[at]] * backward[j][at] / forward[n][at]
                shares.append(weights[owners[at]] * share)
            counts += np.bincount(np.concatenate(used), np.concatenate(shares), len(counts))
        return counts


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Batches joined to frames of about ``COUNTED_WORDS`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= COUNTED_WORDS:
            yield pa.Table.from_batches(held).to_pandas()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).to_pandas()


def learn_languages(
    labelled: DataFrame, pieces: list[str], texts_per_language: int | None = 1000, rounds: int = 3, seed: int = 11
) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from rows with ``doc_id``, ``text`` and ``lang``.

    About ``texts_per_language`` texts of each language are used, chosen by a
    seeded hash of the id; None uses all.  Only sums per piece and language reach the driver.
    """
    spark = labelled.sparkSession
    usable = labelled.where("lang is not null and text is not null")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(counts)
    segmenter = Segmenter(pieces)
    start = np.full((segmenter.none + 1, max(1, len(languages))), 1.0 / segmenter.none)
    start[segmenter.unknown], start[segmenter.none] = FLOOR, 0.0
    if not languages:
        return [], start
    if texts_per_language is not None:
        draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
        limits = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / counts[lang])])
        usable = usable.where(draw < limits[F.col("lang")])
    path = new_work_dir(spark, "language-words")
    (
        usable.select("lang", F.explode(F.split(F.lower("text"), r"[\s%s]+" % MARKS)).alias("word"))
        .where("word != ''")
        .groupBy("lang", "word")
        .count()
        .write.parquet(path)
    )
    words = spark.read.parquet(path)

    probabilities = start
    for _ in range(rounds):
        current = probabilities

        def expected(batches):
            for frame in _joined(batches):
                for lang, rows in frame.groupby("lang"):
                    counts = segmenter.expected_counts(
                        rows["word"].tolist(), rows["count"].to_numpy(float), current[:, languages.index(lang)]
                    )
                    used = np.flatnonzero(counts > 0)
                    columns = [pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "piece", "uses"])

        sums = words.mapInArrow(expected, "lang string, piece long, uses double").groupBy("lang", "piece").agg(F.sum("uses"))
        uses = np.zeros_like(start)
        for lang, piece, n in sums.collect():
            uses[piece, languages.index(lang)] = n
        uses[segmenter.unknown] = uses[segmenter.none] = 0
        probabilities = np.maximum(uses / np.maximum(uses.sum(0), 1), FLOOR)
        probabilities[segmenter.none] = 0.0
    return languages, probabilities


def _words(text: str) -> list[str]:
    text = text.lower()
    for mark in MARKS:
        text = text.replace(mark, " ")
    return text.split()


class Identifier:
    """Scores whole texts within a task."""

    def __init__(self, pieces: list[str], languages: list[str], probabilities: np.ndarray):
        segmenter = Segmenter(pieces)
        self.languages = languages
        self.words = WordRows(lambda words: segmenter.log_likelihood(words, probabilities))

    def __call__(self, texts: Iterable[str | None]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0) for _ in texts]
        readable = []

        def words():
            for text in texts:
                readable.append(text is not None and any(map(str.isalpha, text)))
                yield _words(text) if readable[-1] else []

        totals = enumerate(summed_rows(self.words, words()))
        return [self._best(total) if readable[i] else (UNDETERMINED, 0.0) for i, total in totals]

    def _best(self, total: np.ndarray) -> tuple[str, float]:
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(docs: DataFrame, pieces: list[str], languages: list[str], probabilities: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (probability of that language among the learned ones) of every text.

    Whole texts are scored.  Null texts and texts without a letter, and all
    texts if no language was learned, are ``und`` with score 0.
    """

    def identify(batches):
        identified = Identifier(pieces, languages, probabilities)
        for batch in batches:
            found = identified(each_text(batch.column(1)))
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score"])

    return in_small_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )


class FittingIdentifier(Identifier):
    """Also tells how well a text fits its language: the log-likelihood per character.

    Words with digits (numbers, keys) do not count there, unless a text has no others.
    """

    def __init__(self, pieces: list[str], languages: list[str], probabilities: np.ndarray):
        super().__init__(pieces, languages, probabilities)
        segmenter = Segmenter(pieces)

        def compute(words: list[str]) -> np.ndarray:
            found = segmenter.log_likelihood(words, probabilities)
            lengths = np.array([[len(word) + 1] for word in words], float).reshape(-1, 1)
            plain = np.array([[not any(map(str.isdigit, word))] for word in words], float).reshape(-1, 1)
            return np.concatenate([found, lengths, found * plain, lengths * plain], axis=1)

        self.words = WordRows(compute)

    def _best(self, total: np.ndarray) -> tuple[str, float, float]:
        every, plain = np.split(total, 2)
        lang, score = super()._best(every[:-1])
        judged = plain if plain[-1] > 0 else every
        return lang, score, float(judged[self.languages.index(lang)] / max(judged[-1], 1))


def _judged(docs: DataFrame, model: tuple) -> DataFrame:
    """``docs`` with the language found in each text, its score and how well the text fits it."""
    found = {"found language": pa.string(), "found score": pa.float64(), "found fit": pa.float64()}

    def judge(batches):
        identified = FittingIdentifier(*model)
        for batch in batches:
            judged = [(*f, 0.0)[:3] for f in identified(each_text(batch.column("text")))]
            columns = [pa.array([j[i] for j in judged], kind) for i, kind in enumerate(found.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *found])

    schema = T.StructType([*docs.schema.fields, *[T.StructField(c, T.StringType() if c == "found language" else T.DoubleType()) for c in found]])
    path = new_work_dir(docs.sparkSession, "judged-languages")
    in_small_batches(docs).mapInArrow(judge, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def documents_in_known_languages(
    docs: DataFrame, pieces: list[str], least_score: float = 0.5, most_unlike: float = 2.0, least_share: float = 0.001, **options
) -> DataFrame:
    """Rows of ``docs`` whose text is in one of the languages that its own ``lang`` column names.

    A language is known if it has at least ``least_share`` of all labelled texts.
    A text must also fit its language: its log-likelihood per character may be
    ``most_unlike`` times that of the language's median text at most.  Texts in
    other languages and random letters are beyond that.

    Languages are learned from all their labelled texts, unless ``options`` for
    ``learn_languages`` say otherwise, and the medians are those of all texts.
    """
    counts = {r.lang: r["count"] for r in docs.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    languages = [lang for lang, n in counts.items() if n >= least_share * sum(counts.values())]
    labelled = docs.where(F.col("lang").isin(languages))
    judged = _judged(docs, (pieces, *learn_languages(labelled, pieces, **{"texts_per_language": None, **options})))
    own = judged.where((F.col("lang") == F.col("found language")) & F.col("text").isNotNull())
    typical = own.groupBy("lang").agg(F.percentile_approx("found fit", 0.5).alias("fit")).collect()
    known = F.lit(False)
    if typical:
        least = F.create_map(*[F.lit(x) for r in typical for x in (r.lang, most_unlike * r.fit)])
        known = (F.col("found score") >= least_score) & (F.col("found fit") >= F.try_element_at(least, F.col("found language")))
    return judged.where(known).select(*docs.columns)
