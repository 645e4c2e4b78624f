"""Document quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a policy (a versioned choice of rules) is
a bit mask: applying another policy, or asking what a rule alone removes,
never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import textscan
from lakeward.llm.holdout import may_teach
from lakeward.llm.textscan import text_blocks

WINDOW_WORDS = 5
# Terms of abuse are learned from at most this many labelled texts. A term is in this share of the toxic ones at least,
# and in ten times as many toxic texts as others. Any term has harmless uses, so texts are judged by how many there are and
# how they differ.
MAX_EXAMPLES = 8000
LEAST_TOXIC_SHARE = 0.02
LEAST_TOXIC_TEXTS = 5
# First and last characters of scripts that put no spaces between words, with their punctuation:
# Thai and Lao, Tibetan, Myanmar, Khmer, Chinese and Japanese (three ranges), full-width forms, rare Chinese characters.
UNSPACED = (
    (0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF),
    (0xFF00, 0xFFEF), (0x20000, 0x3FFFF),
)

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_letters", "n_capitals", "n_exclamations", "n_abusive", "n_echoes",
    "n_abusive_terms", "n_unspaced",
)


@dataclass(frozen=True)
class Rule:
    """A condition in SQL over the measurements; a document that meets it fails."""

    name: str
    fails: str


# A rule's bit is its position, so new rules go at the end.
RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 AND 10 * n_dup_lines > 5 * n_lines"),
    Rule("capitals", "n_letters >= 20 AND 10 * n_capitals > 4 * n_letters"),
    Rule("exclamations", "10 * n_exclamations > 3 * n_words"),
    # Characters of scripts without spaces make no word too short or too long.
    Rule("word_length", "word_chars + n_unspaced < 2 * n_words OR word_chars - n_unspaced > 25 * n_words"),
    # Several terms that make up half a percent of the words, or one that makes up a tenth.
    Rule("abuse", "(n_abusive_terms > 1 AND 200 * n_abusive > n_words) OR 10 * n_abusive > n_words"),
    Rule("echoed_words", "10 * n_echoes > 3 * n_words"),
)
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": tuple(r.name for r in RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def _unspaced_heads() -> np.ndarray:
    """Which first two bytes of a UTF-8 character belong to a script without spaces."""
    table = np.zeros(1 << 16, dtype=bool)
    for first, last in UNSPACED:
        # The second byte changes every 64 characters, or every 4,096 beyond 16 bits.
        for code in range(first, last + 1, 64 if last < 1 << 16 else 4096):
            head = chr(code).encode()
            table[head[0] << 8 | head[1]] = True
    return table


def learn_abusive_terms(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Words that mark toxic texts, learned from ``labels`` (doc_id, toxic)."""
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    examples = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES).select("doc_id", "toxic")
    # Copies of a text count once.
    texts = docs.select("doc_id", "text").join(examples, "doc_id").groupBy("toxic", F.lower("text").alias("text")).count()
    words = texts.select("toxic", F.explode(F.array_distinct(F.split("text", r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word"))
    toxic, harmless = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)
    least = max(LEAST_TOXIC_TEXTS, LEAST_TOXIC_SHARE * texts.filter("toxic = 1").count())
    terms = words.filter("word != ''").groupBy("word").agg(toxic.alias("toxic"), harmless.alias("harmless"))
    return sorted(r.word for r in terms.filter((F.col("toxic") >= least) & (F.col("toxic") >= 10 * F.col("harmless"))).collect())


def _measure(batches: Iterable[pa.RecordBatch], terms: Sequence[str]) -> Iterator[pa.RecordBatch]:
    abusive = np.sort(np.array([_word_hash(w) for w in terms], dtype=np.uint64))
    symbols, letters, capitals = (np.zeros(256, dtype=bool) for _ in range(3))
    symbols[list(b"#*$%&|<>")] = True
    capitals[65:91] = True
    letters[65:91] = letters[97:123] = True
    unspaced = _unspaced_heads()
    for block in text_blocks(batches):
        n, data, offsets = len(block), block.data, block.offsets
        words = block.words(textscan.NOT_SPACE)
        first_bytes = textscan.NOT_SPACE[data] & ((data & 0xC0) != 0x80)

        windows, at = words.shingles(WINDOW_WORDS)
        rows = words.rows[at]
        often, _ = textscan.repeated(windows + textscan.mix(rows.astype(np.uint64)))

        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([breaks, offsets[1:]]))
        worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
        starts, ends = starts[worded], ends[worded]
        line_rows = np.searchsorted(offsets, starts, "right") - 1
        _, again = textscan.repeated(block.hashes().of(starts, ends) + textscan.mix(line_rows.astype(np.uint64)))

        plain = block.words(textscan.ALPHANUMERIC, textscan.FOLDED_VALUES)
        abuse = np.flatnonzero(np.isin(plain.hashes, abusive))
        found = np.unique(plain.rows[abuse] * len(abusive) + np.searchsorted(abusive, plain.hashes[abuse]))
        heads = data.astype(np.uint16) << 8
        heads[:-1] |= data[1:]
        echoes = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1]))
        measured = {
            "n_words": words.counts,
            "word_chars": textscan.sum_by_row(first_bytes, offsets),
            "n_symbols": textscan.sum_by_row(symbols[data], offsets),
            "n_lines": textscan.count_by_row(line_rows, n),
            "n_dup_lines": textscan.count_by_row(line_rows[again], n),
            "n_repeat_words": textscan.covered_by_row(at[often], rows[often], WINDOW_WORDS, n),
            "n_letters": textscan.sum_by_row(letters[data], offsets),
            "n_capitals": textscan.sum_by_row(capitals[data], offsets),
            "n_exclamations": textscan.sum_by_row(data == ord("!"), offsets),
            "n_abusive": textscan.count_by_row(plain.rows[abuse], n),
            "n_echoes": textscan.count_by_row(words.rows[echoes], n),
            "n_abusive_terms": textscan.count_by_row(found // max(len(abusive), 1), n),
            "n_unspaced": textscan.sum_by_row(unspaced[heads] & first_bytes, offsets),
        }
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), *(pa.array(measured[m].astype(np.int64)) for m in MEASURES)],
            names=["doc_id", *MEASURES],
        )


def _word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return textscan.RangeHashes(textscan.FOLDED_VALUES[data]).of(np.array([0]), np.array([len(data)]))[0]


def rule_ledger(docs: DataFrame, abusive_terms: Sequence[str] = ()) -> DataFrame:
    """doc_id, the measurements and ``failed_rules``, one bit for each failed rule.

    Words are runs without white space. One row per input row, repeated rows and
    NULL ids included; a NULL or empty text has no words. Other columns are ignored.
    Without ``abusive_terms`` (single lower-case words) no document fails the abuse rule.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    measured = docs.select("doc_id", "text").mapInArrow(lambda batches: _measure(batches, abusive_terms), schema)
    bits = " + ".join(f"IF({r.fails}, {1 << k}L, 0L)" for k, r in enumerate(RULES))
    return measured.withColumn("failed_rules", F.expr(bits))


def apply_policy(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Add ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it removes.

    One pass over the ledger; partial counts are merged, so its size does not matter.
    """
    mask = policy_mask(policy)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    rules = [(k, r.name) for k, r in enumerate(RULES) if mask >> k & 1]
    counts = ledger.agg(
        *(F.count_if(failed.bitwiseAND(F.lit(1 << k)) != 0).alias(f"failed_{k}") for k, _ in rules),
        *(F.count_if(failed == F.lit(1 << k)).alias(f"alone_{k}") for k, _ in rules),
    )
    per_rule = [
        F.struct(F.lit(name).alias("rule"), F.col(f"failed_{k}").alias("n_failed"), F.col(f"alone_{k}").alias("n_alone"))
        for k, name in rules
    ]
    return counts.select(F.inline(F.array(*per_rule)))


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The measurements of every document, the base rules' verdict and that of the current policy."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(may_teach(F.col("doc_id")))
    ledger = rule_ledger(docs, learn_abusive_terms(docs, labels))
    base_failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask("base"))) != 0
    return apply_policy(ledger).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "failed_rules",
    )
