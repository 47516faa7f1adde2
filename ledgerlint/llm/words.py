"""Word-wise scoring of whole texts in tasks, a bounded number of words at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlint.functions.shipping import ship_by_value

ship_by_value(__name__)


BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
# What Python needs for a word in a dictionary besides its characters, in bytes.
WORD_BYTES = 160


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose rows tasks get in batches of 4 MB from now on, unless the session sets a size of its own.

    Spark and Python each hold several copies of a batch; at Spark's default of
    64 MB, texts alone would fill a good part of an executor's memory.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_SIZE, None) is None:
        conf.set(BATCH_SIZE, "4m")
    return df


def each_text(column: pa.Array) -> Iterator:
    """The values of an Arrow column one at a time, so that no second copy of a batch of texts is held."""
    return (value.as_py() for value in column)


class WordRows:
    """Numbers the distinct words a task meets and keeps one computed row of values for each.

    ``compute`` gets a list of new words and returns an array with one row per
    word.  When the words and their rows fill ``most_bytes``, all are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], most_bytes: int = 48 << 20):
        self.compute, self.most_bytes = compute, most_bytes
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.rows: np.ndarray | None = None

    def of(self, words: list[str]) -> np.ndarray:
        """The rows of ``words``, in their order."""
        numbers = self.numbers
        row_bytes = self.rows[:1].nbytes if self.rows is not None else 0
        if self.characters + len(numbers) * (WORD_BYTES + row_bytes) > self.most_bytes:
            numbers.clear()
            self.characters, self.rows = 0, None
        new = list(set(words).difference(numbers))
        if new or self.rows is None:
            values, used = np.asarray(self.compute(new)), len(numbers)
            if self.rows is None or used + len(new) > len(self.rows):
                grown = np.zeros((3 * (used + len(new)) // 2 + 1024, *values.shape[1:]), values.dtype)
                if used:
                    grown[:used] = self.rows[:used]
                self.rows = grown
            self.rows[used : used + len(new)] = values
            self.characters += sum(map(len, new))
            numbers.update(zip(new, range(used, used + len(new))))
        return self.rows[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))]


def in_runs(word_lists: Iterable[list[str]], most: int = 200_000) -> Iterator[list[list[str]]]:
    """Group the texts' word lists into runs of about ``most`` words; no text is cut."""
    run, held = [], 0
    for words in word_lists:
        run.append(words)
        held += len(words)
        if held >= most:
            yield run
            run, held = [], 0
    if run:
        yield run


def summed_rows(rows: WordRows, word_lists: Iterable[list[str]]) -> Iterator[np.ndarray]:
    """For each text the sum of its words' rows (zeros for a text without words)."""
    for run in in_runs(word_lists):
        values = rows.of(list(chain.from_iterable(run)))
        ends = np.cumsum([len(words) for words in run])
        sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
        starts = ends - [len(words) for words in run]
        yield from sums[ends] - sums[starts]
