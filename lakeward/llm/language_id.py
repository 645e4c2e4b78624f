"""Language identification with a character language model per language.

Each model is an interpolated Kneser-Ney model of four characters. Words are
scored in every language, and a text gets the language whose model needs the
fewest nats per character. Four characters fit one 64-bit key, so all models
are sorted arrays of keys with a column per language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import textscan
from lakeward.llm.holdout import held_out, may_teach
from lakeward.llm.tables import staged
from lakeward.llm.textscan import TextBlock, text_blocks

ORDER = 4
DISCOUNT = 0.75
# Word edges, as characters that no word has.
BEGIN, END = 1, 2
# The models keep at most this many four-character sequences (with their language), chosen by their share of the language.
MAX_GRAMS = 1_000_000
# A text is foreign to its best language if it needs this many nats a character more than that language's own texts.
REJECT_MARGIN = 1.5


def _alphabet() -> np.ndarray:
    """For each 16-bit character: its lower-case form, or 0 if it is no letter."""
    table = np.zeros(1 << 16, dtype=np.uint16)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_cache: dict[str, np.ndarray] = {}


@dataclass
class BlockWords:
    """The distinct words of a block as keys of four characters, and where each word occurs.

    ``keys`` holds, for every character of every distinct word and for its end,
    that character with the three before it. ``word`` says which distinct word it is of.
    """

    keys: np.ndarray
    word: np.ndarray
    lengths: np.ndarray
    occurrence: np.ndarray  # distinct word of each word in the block
    rows: np.ndarray


def _block_words(block: TextBlock) -> BlockWords:
    if "letters" not in _cache:
        _cache["letters"] = _alphabet()
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    beyond = np.flatnonzero(codes >= 1 << 16)
    if len(beyond):
        # Letters beyond 16 bits share the codes of a rarely used range.
        distinct, where = np.unique(codes[beyond], return_inverse=True)
        codes = codes.copy()
        codes[beyond] = np.array([0x3400 + c % 4096 if chr(c).isalpha() else 0 for c in distinct.tolist()], dtype=np.uint32)[where]
    chars = _cache["letters"][codes]
    heads = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=heads[1:])
    offsets = np.minimum(heads[block.offsets], len(chars))

    inside = np.zeros(len(chars) + 2, dtype=bool)
    inside[1:-1] = chars > 0
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(chars))]
    opens[edges], closes[edges - 1] = inside[1:-1][edges], inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1

    hashes = textscan.RangeHashes(textscan.mix(chars.astype(np.uint64))).of(starts, ends)
    _, first, occurrence = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = starts[first], (ends - starts)[first]

    # Lay the distinct words out with three begin marks before and an end mark after each.
    room = lengths + ORDER
    places = np.cumsum(room) - room
    laid = np.full(int(room.sum()), BEGIN, dtype=np.uint64)
    inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    laid[np.repeat(places + ORDER - 1, lengths) + inner] = chars[np.repeat(starts, lengths) + inner]
    laid[places + room - 1] = END
    scored = lengths + 1
    inner = np.arange(int(scored.sum())) - np.repeat(np.cumsum(scored) - scored, scored)
    at = np.repeat(places + ORDER - 1, scored) + inner
    keys = laid[at - 3] << 48 | laid[at - 2] << 32 | laid[at - 1] << 16 | laid[at] if len(at) else laid
    return BlockWords(keys, np.repeat(np.arange(len(lengths)), scored), scored, occurrence, rows)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(where, np.concatenate(counts), len(distinct))


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, how often each sequence of four characters occurs in this partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for block in text_blocks(batches):
        words = _block_words(block)
        langs = np.array(block.rows.column("lang").to_pylist(), dtype=object)
        for lang in set(langs):
            own = np.bincount(words.occurrence[(langs == lang)[words.rows]], minlength=len(words.lengths))
            used = own[words.word] > 0
            keys, counts = _merged([words.keys[used]], [own[words.word][used]])
            if lang in totals:
                keys, counts = _merged([totals[lang][0], keys], [totals[lang][1], counts])
            totals[lang] = keys, counts
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(textscan.to_signed(keys)), pa.array(counts.astype(np.int64))],
            names=["lang", "gram", "n"],
        )


@dataclass
class Level:
    """What one order of the models adds: discounted shares of sequences, and weights left after contexts."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


@dataclass
class LanguageModels:
    languages: list[str]
    levels: list[Level]
    grams: np.ndarray  # all four-character sequences seen
    costs: np.ndarray  # their cost in nats, a column per language
    usual: np.ndarray  # each language's own cost per character

    def cost(self, keys: np.ndarray) -> np.ndarray:
        """Nats for each key's last character, given the three before it, in every language."""
        if not len(self.grams):
            return np.zeros((len(keys), len(self.languages)))
        at = np.minimum(np.searchsorted(self.grams, keys), len(self.grams) - 1)
        costs = self.costs[at]
        unseen = np.flatnonzero(self.grams[at] != keys)
        if len(unseen):
            distinct, where = np.unique(keys[unseen], return_inverse=True)
            costs[unseen] = -np.log(_interpolate(self.levels, distinct))[where]
        return costs


def _look_up(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where((sorted_keys[at] == keys)[:, None], values[at], default)


def _interpolate(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    chance = np.full((len(keys), levels[0].shares.shape[1]), 1 / (1 << 16))
    for size, level in enumerate(levels, 1):
        own = keys & np.uint64((1 << 16 * size) - 1)
        chance = _look_up(level.grams, level.shares, own, 0.0) + _look_up(
            level.contexts, level.left, own >> np.uint64(16), 1.0
        ) * chance
    return chance


def build_models(languages: list[str], lang: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Kneser-Ney models from counted sequences; ``lang`` numbers each sequence's language.

    Only the longest sequences are counted by occurrences. A shorter one counts
    by how many different characters come before it, and so the models of all
    orders follow from one table.
    """
    width, levels = len(languages), []
    own_grams, own_lang, own_counts = grams, lang, counts.astype(float)
    for size in range(ORDER, 0, -1):
        keys, where = np.unique(own_grams, return_inverse=True)
        table = np.zeros((len(keys), width))
        np.add.at(table, (where, own_lang), own_counts)
        contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
        totals, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(totals, of, table)
        np.add.at(kinds, of, table > 0)
        shares = np.maximum(table - DISCOUNT, 0) / np.maximum(totals[of], 1)
        left = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
        levels.insert(0, Level(keys, shares, contexts, left))
        # One count for each different longer sequence that ends like this.
        seen = np.argwhere(table > 0)
        own_grams = keys[seen[:, 0]] & np.uint64((1 << 16 * (size - 1)) - 1)
        own_lang, own_counts = seen[:, 1], np.ones(len(seen))
    distinct = levels[-1].grams
    costs = -np.log(_interpolate(levels, distinct)) if len(distinct) else np.zeros((0, width))
    spent, total = np.zeros(width), np.zeros(width)
    np.add.at(spent, lang, counts * costs[np.searchsorted(distinct, grams), lang] if len(grams) else 0)
    np.add.at(total, lang, counts)
    return LanguageModels(languages, levels, distinct, costs, spent / np.maximum(total, 1))


def train(docs: DataFrame, max_grams: int = MAX_GRAMS) -> LanguageModels:
    """Learn every language named in ``lang`` from the whole texts (rows without a language are ignored).

    Sequences are counted over all rows. The models keep ``max_grams`` of them, those that make up
    the largest shares of their languages: a small language keeps all it has before a large one
    keeps its rarest.
    """
    counts = staged(
        docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "grams",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    counted = counts.join(totals, "lang").orderBy(share.desc(), "lang", "gram").limit(max_grams).select("lang", "gram", "n").toPandas()
    languages = sorted(counted["lang"].unique())
    number = counted["lang"].map({lang: k for k, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    return build_models(languages, number, counted["gram"].to_numpy(dtype=np.int64).view(np.uint64), counted["n"].to_numpy())


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), cost (nats per character) and ``foreign``; one row per input row.

    A text without letters, or a NULL one, is ``und`` with score 0. ``foreign``
    marks texts that fit no learned language well, though the closest is named.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, n = _block_words(block), len(block)
            costs = models.cost(words.keys)
            width = len(models.languages)
            totals = np.zeros((n, width))
            for k in range(width):
                per_word = np.bincount(words.word, costs[:, k], len(words.lengths))
                totals[:, k] = np.bincount(words.rows, per_word[words.occurrence], n)
            sizes = np.bincount(words.rows, words.lengths[words.occurrence], n)
            known = (sizes > 0) & (width > 0)
            mean = totals / np.maximum(sizes, 1)[:, None]
            best = mean.argmin(axis=1) if width else np.zeros(n, dtype=np.int64)
            least = mean[np.arange(n), best] if width else np.zeros(n)
            score = 1 / np.exp(least[:, None] - mean).sum(axis=1) if width else np.zeros(n)
            names = np.array([*models.languages, "und"], dtype=object)[np.where(known, best, width)]
            usual = models.usual[best] if width else np.zeros(n)
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column("doc_id"),
                    pa.array(names, pa.string()),
                    pa.array(np.where(known, score, 0.0)),
                    pa.array(least),
                    pa.array(known & (least > usual + REJECT_MARGIN)),
                ],
                names=["doc_id", "lang_pred", "score", "cost", "foreign"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, lang_pred string, score double, cost double, foreign boolean"
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    models = train(docs.filter(may_teach(F.col("doc_id"))))
    return identify(docs, models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "foreign"
    )
