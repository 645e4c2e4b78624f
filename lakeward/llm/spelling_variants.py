"""Group the spelling variants of words: each rare word leads to the frequent word it misspells.

Words one edit apart are found over a reduced alphabet. Each letter is hashed
to one of a few symbols, so that a word has few possible neighbours: all of them
are generated and joined with the reduced words that occur. Only pairs met
there are compared letter by letter. The alphabet grows with the seventh root
of the vocabulary, which keeps the words behind a reduced word few at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.tables import filter_words, membership_filter, passes, staged
from lakeward.llm.textscan import FOLDED_VALUES, TextBlock, Words, mix, text_blocks, to_signed

MIN_LENGTH = 7
MIN_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
FEWEST_SYMBOLS = 4

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Neighbours generated at once.
_CHUNK = 1 << 21

_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def letter_runs(block: TextBlock) -> tuple[Words, np.ndarray]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF, hashed with A-Z as a-z, and their lengths in characters."""
    # These letters beyond ASCII are the characters whose first byte is C3.
    lead = block.data == 0xC3
    mask = _ASCII_LETTER[block.data] | lead
    mask[1:] |= lead[:-1]
    words = block.runs(mask, FOLDED_VALUES)
    leads = np.zeros(len(lead) + 1, dtype=np.int64)
    np.cumsum(lead, out=leads[1:])
    return words, words.ends - words.starts - (leads[words.ends] - leads[words.starts])


def _count_words(min_length: int) -> Callable:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, lengths = letter_runs(block)
            at = np.flatnonzero(lengths >= min_length)
            _, first, counts = np.unique(words.hashes[at], return_index=True, return_counts=True)
            lower = block.data + np.where((block.data >= 65) & (block.data <= 90), 32, 0).astype(np.uint8)
            text, starts, ends = lower.tobytes(), words.starts[at[first]].tolist(), words.ends[at[first]].tolist()
            found = pa.array([text[s:e] for s, e in zip(starts, ends, strict=True)], pa.binary())
            yield pa.record_batch({"word": found.cast(pa.string()), "n": pa.array(counts.astype(np.int64))})

    return count


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, for the words of all texts that are long and frequent enough."""
    counted = docs.select("text").mapInArrow(_count_words(min_length), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class _Reduced:
    """Words of a batch over an alphabet of ``symbols`` letters, with the sums that hashes of edited words are made of."""

    def __init__(self, words: pa.Array, symbols: int) -> None:
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.letters = (codes % symbols + 1).astype(np.uint64)
        self.lengths, self.symbols = lengths, symbols
        self.powers = np.full(int(lengths.max(initial=0)) + 2, _BASE, dtype=np.uint64)
        self.powers[0] = 1
        np.cumprod(self.powers, out=self.powers)
        place = np.arange(len(codes)) - np.repeat(self.starts, lengths)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(self.letters * self.powers[place], out=self.sums[1:])
        self.totals = self.sums[self.ends] - self.sums[self.starts]

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word numbers and hashes of everything one edit away, the word itself included, in bounded chunks."""
        yield np.arange(len(self.totals)), mix(self.totals)
        one_of = np.arange(1, self.symbols + 1, dtype=np.uint64)
        # Every word has a slot for each letter and one for its end.
        slots, step = np.cumsum(self.lengths + 1), max(1, _CHUNK // (2 * self.symbols + 1))
        for low in range(0, int(slots[-1]) if len(slots) else 0, step):
            slot = np.arange(low, min(low + step, int(slots[-1])))
            word = np.searchsorted(slots, slot, "right")
            at = slot - word
            place = at - self.starts[word]
            before, power, total = self.sums[at] - self.sums[self.starts[word]], self.powers[place], self.totals[word]
            inserted = (before + (total - before) * _BASE)[:, None] + power[:, None] * one_of
            yield np.repeat(word, self.symbols), mix(inserted.ravel())
            inner = np.flatnonzero(place < self.lengths[word])
            word, before, power, total = word[inner], before[inner], power[inner], total[inner]
            own = self.letters[at[inner]] * power
            replaced = (total - own)[:, None] + power[:, None] * one_of
            yield np.repeat(word, self.symbols), mix(replaced.ravel())
            yield word, mix(before + (total - before - own) * _INVERSE)


def _reduce(symbols: int) -> Callable:
    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = mix(_Reduced(batch.column("word"), symbols).totals)
            yield batch.append_column("reduced", pa.array(to_signed(hashes)))

    return reduce


def _neighbours(symbols: int, occurring: np.ndarray) -> Callable:
    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("reduced").to_numpy()
            for word, near in _Reduced(batch.column("word"), symbols).neighbours():
                likely = passes(occurring, near)
                columns = {"reduced": pa.array(own[word[likely]]), "near": pa.array(to_signed(near[likely]))}
                yield pa.record_batch(columns)

    return generate


def near_words(counts: DataFrame) -> DataFrame:
    """word, near and near_n: all ordered pairs of the words in ``counts`` (word, n) that are exactly one edit apart."""
    symbols = FEWEST_SYMBOLS
    size = counts.count()
    while symbols**7 < 8 * size:
        symbols += 1
    words = staged(counts.select("word", "n").mapInArrow(_reduce(symbols), "word string, n bigint, reduced bigint"), "reduced-words")
    # Words that are reduced to the same one have the same neighbours.
    shapes = words.groupBy("reduced").agg(F.min("word").alias("word"))
    occurring = membership_filter(words, "reduced", filter_words(size))
    near = shapes.mapInArrow(_neighbours(symbols, occurring), "reduced bigint, near bigint").distinct()
    other = words.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"), F.col("reduced").alias("near"))
    return (
        near.join(other, "near")
        .join(words, "reduced")
        .filter(F.levenshtein("word", "near_word", 1) == 1)
        .select("word", F.col("near_word").alias("near"), "near_n")
    )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Adds root, the end of each word's way from form to form. Every pass doubles the steps taken."""
    ways = staged(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = staged(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        ways = stepped.select("word", "root")
        if stepped.filter("next IS NOT NULL").isEmpty():
            return forms.join(ways, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO
) -> DataFrame:
    """Words of all texts with the more frequent word that each is a variant of.

    Words are runs of Latin letters, with A-Z as a-z. Returns word, form, root, n
    (occurrences), n_near (words one edit away) and form_n. The form is the most
    frequent near word (of equals the first in character order) if it is
    ``form_ratio`` times as frequent; otherwise it is NULL. Following forms to the last
    gives the root.

    A NULL text has no words, repeated rows count again, and no column but
    ``text`` is read. Without texts the result is empty.
    """
    counts = staged(word_counts(docs, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = F.col("best.rank") * -1 >= form_ratio * F.col("n")
    forms = counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"),
        F.when(often, F.col("best.rank") * -1).alias("form_n"),
    )
    return _with_roots(staged(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
