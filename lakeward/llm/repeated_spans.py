"""Remove passages that documents share, byte for byte.

A byte goes if it lies in a run of 100 bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one. This is what a suffix
array sorted only through its first 100 bytes shows. No suffix is sorted here:
windows are grouped by hashes, in passes that touch fewer places each time:

1. Windows are grouped by their anchor: the 12 bytes in them with the
   smallest hash. Neighbouring windows mostly share an anchor, so one row
   stands for a stretch of about 45 windows. Stretches that are the same as a
   whole are settled here, and so are those whose anchor is found nowhere else.
2. Groups are split by the 44 bytes before or after the anchor, whichever the
   window has in full. Stretches that differ in it have no window in common.
3. Only what is still unclear is compared window by window, through all bytes.

Each task first settles what it can among its own documents. A passage that a
third of all documents share thus reaches the shuffle once per block of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm import textscan
from lakeward.llm.tables import membership_filter, passes, staged
from lakeward.llm.textscan import RangeHashes, TextBlock, text_blocks, to_signed

WINDOW_BYTES = 100
ANCHOR_BYTES = 12
_SIDE = (WINDOW_BYTES - ANCHOR_BYTES) // 2
_REACH = WINDOW_BYTES - ANCHOR_BYTES + 1  # places in a window where its anchor may start

# What a row says of its stretch of windows.
OPEN = 0  # to be compared with other blocks
REPEATED = 1  # the whole stretch starts earlier in the same block
DIFFERS = 2  # shares its anchor with many different stretches of the same block
MARKER = 3  # no stretch: tells other blocks that this anchor has many different stretches
# So many different stretches in one block make an anchor a frequent one.
_MANY = 8

_PLACE = ["doc_id", "version", "start", "size"]


def _version(hashes: RangeHashes, offsets: np.ndarray) -> np.ndarray:
    """16 bits of each text's hash, to tell apart rows that share an id."""
    return (hashes.of(offsets[:-1], offsets[1:]) & np.uint64(0x7FFF)).astype(np.int16)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima to and from every width-th place."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    forward = np.minimum.accumulate(table, axis=1).ravel()
    backward = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _stretches(block: TextBlock, hashes: RangeHashes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, first window, number of windows, anchor's distance, anchor hash, digest.

    The digest holds 16 bits of the hash of each side of the anchor, and 32 of the whole content.
    """
    n = len(block.data)
    if n < WINDOW_BYTES:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    at = np.arange(n - ANCHOR_BYTES + 1)
    anchors = hashes.of(at, at + ANCHOR_BYTES)
    # The place in the low bits makes the leftmost of equal anchors the smallest.
    place_bits = np.uint64(28)
    chosen = _sliding_minimum((anchors >> place_bits << place_bits) | at.astype(np.uint64), _REACH)
    chosen = (chosen & np.uint64((1 << 28) - 1)).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, dtype=np.int32)
    lows, highs = block.offsets[:-1], block.offsets[1:] - WINDOW_BYTES + 1
    whole = highs > lows
    np.add.at(inside, lows[whole], 1)
    np.add.at(inside, highs[whole], -1)
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= (chosen[1:] != chosen[:-1]) | ~inside[:-1]
    begins[lows[whole]] = True
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(chosen)), block.offsets[rows + 1] - WINDOW_BYTES + 1)
    places = chosen[starts]
    before = hashes.of(np.maximum(places - _SIDE, block.offsets[rows]), places + ANCHOR_BYTES)
    after = hashes.of(places, np.minimum(places + ANCHOR_BYTES + _SIDE, block.offsets[rows + 1]))
    whole_hash = hashes.of(starts, ends + WINDOW_BYTES - 1)
    digest = before >> np.uint64(48) << np.uint64(48) | after >> np.uint64(48) << np.uint64(32) | whole_hash >> np.uint64(32)
    return rows, starts, ends - starts, places - starts, anchors[places], digest


def _ranks(ids: pa.Array) -> np.ndarray:
    """The order of ids, equal for equal ones; NULL comes first."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def _settle(contents: np.ndarray, ranks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which items have an equal one that starts earlier."""
    order = np.lexsort((starts, ranks, contents))
    sorted_contents = contents[order]
    new = np.append(True, sorted_contents[1:] != sorted_contents[:-1]) if len(order) else np.zeros(0, dtype=bool)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.empty(len(order), dtype=bool)
    later[order] = (ranks[first] != ranks[order]) | (starts[first] != starts[order])
    return later


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        hashes = block.hashes()
        rows, places, sizes, distances, anchors, digests = _stretches(block, hashes)
        contents = textscan.mix(anchors) + digests
        starts = places - block.offsets[rows]
        ids = block.rows.column("doc_id")
        known = _settle(contents, _ranks(ids)[rows], starts)
        found, counts = np.unique(anchors[~known], return_counts=True)
        varied = found[counts >= _MANY]
        kinds = np.where(known, REPEATED, np.where(np.isin(anchors, varied), DIFFERS, OPEN)).astype(np.int8)
        # Settled rows get keys of their own, so that no common passage gathers in one task.
        own = textscan.mix(contents + textscan.mix((rows * 1_000_003 + starts).astype(np.uint64)))
        keys = np.where(kinds == OPEN, anchors, own)
        # One number holds version, start, distance and size: these rows are most of what is shuffled.
        packed = _version(hashes, block.offsets)[rows].astype(np.int64) << 48 | starts << 16 | distances << 8 | sizes
        markers = np.zeros(len(varied), dtype=np.int64)
        columns = [
            pa.array(to_signed(np.concatenate([keys, varied]))),
            pa.array(np.concatenate([to_signed(digests), markers])),
            pa.concat_arrays([ids.take(pa.array(rows)), pa.nulls(len(varied), ids.type)]),
            pa.array(np.concatenate([packed, markers])),
            pa.array(np.concatenate([kinds, markers + MARKER]).astype(np.int8)),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "digest", "doc_id", "place", "kind"])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the shuffle."""
    codec = pa.Codec("zstd", 4)
    for block in text_blocks(batches):
        texts = [block.data[a:b].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("doc_id"),
                pa.array(_version(block.hashes(), block.offsets)),
                pa.array(np.diff(block.offsets)),
                pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary()),
            ],
            names=["doc_id", "version", "n_bytes", "packed"],
        )


def _unpack(batch: pa.RecordBatch) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    return [
        np.frombuffer(codec.decompress(p, n, asbytes=True), dtype=np.uint8) if n else np.zeros(0, dtype=np.uint8)
        for p, n in zip(batch.column("packed").to_pylist(), batch.column("n_bytes").to_pylist(), strict=True)
    ]


def _list_field(lists: pa.ListArray, name: str) -> np.ndarray:
    return lists.flatten().field(name).to_numpy(zero_copy_only=False).astype(np.int64)


def _slices(batches: Iterable[pa.RecordBatch], size: int = textscan.BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches of about ``size`` bytes of text each."""
    for batch in batches:
        ends = np.cumsum(batch.column("n_bytes").to_numpy())
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window asked for, keyed by the hash of all its bytes."""
    # Larger blocks, because only parts of these texts are looked at.
    for batch in _slices(batches, 3 * textscan.BLOCK_BYTES):
        texts = _unpack(batch)
        offsets = np.cumsum([0, *map(len, texts)])
        stretches = batch.column("stretches")
        counts = pc.list_value_length(stretches).to_numpy(zero_copy_only=False).astype(np.int64)
        rows, sizes = np.repeat(np.arange(len(texts)), counts), _list_field(stretches, "size")
        first = np.repeat(_list_field(stretches, "start"), sizes)
        starts = first + np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = np.repeat(rows, sizes)
        places = offsets[rows] + starts
        hashes = RangeHashes(textscan.BYTE_VALUES[np.concatenate(texts)]).of(places, places + WINDOW_BYTES)
        ids = batch.column("doc_id")
        known = _settle(hashes, _ranks(ids)[rows], starts)
        # Neighbouring windows that are settled travel as one row.
        order = np.lexsort((starts, rows))
        rows, starts, hashes, known = rows[order], starts[order], hashes[order], known[order]
        follows = np.append(False, known[1:] & known[:-1] & (rows[1:] == rows[:-1]) & (np.diff(starts) <= 1))
        heads = np.flatnonzero(~follows)
        lasts = np.append(heads[1:], len(starts)) - 1
        sizes = starts[lasts] - starts[heads] + 1
        rows, starts, hashes, known = rows[heads], starts[heads], hashes[heads], known[heads]
        own = textscan.mix(hashes + textscan.mix((rows * 1_000_003 + starts).astype(np.uint64)))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(to_signed(np.where(known, own, hashes))),
                ids.take(pa.array(rows)),
                batch.column("version").take(pa.array(rows)),
                pa.array(starts),
                pa.array(sizes.astype(np.int32)),
                pa.array(known),
            ],
            names=["key", *_PLACE, "known"],
        )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Stretches of windows that also start earlier: doc_id, version, start (byte), size (windows)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {id_type}, version smallint, start bigint, size int"
    rows = docs.select("doc_id", "text").mapInArrow(
        _scan, f"key bigint, digest bigint, doc_id {id_type}, place bigint, kind tinyint"
    )
    here = F.struct("doc_id", "start")
    is_open = F.col("kind") == OPEN
    anchor = Window.partitionBy("key")

    def differing(side: str) -> Column:
        group = Window.partitionBy("key", F.expr(side))
        return F.min("digest").over(group) != F.max("digest").over(group)

    compared = (
        # Dealt out as they are: columns made before the shuffle would double it.
        rows.repartition("key")
        .withColumn("start", F.expr("shiftright(place, 16) & 4294967295"))
        .withColumn("first", F.min(F.when(is_open, here)).over(Window.partitionBy("key", "digest")))
        .withColumn("repeated", (F.col("kind") == REPEATED) | (is_open & (here > F.col("first"))))
        .withColumn("frequent", (F.col("kind") == DIFFERS) | (F.max("kind").over(anchor) == MARKER))
        .withColumn("before", F.col("frequent") | differing("shiftright(digest, 48)"))
        .withColumn("after", F.col("frequent") | differing("shiftright(digest, 32) & 65535"))
        .filter((F.col("kind") != MARKER) & (F.col("repeated") | F.col("before") | F.col("after")))
        # Windows that have all of the bytes before the anchor come first in a stretch.
        .withColumn("size", F.expr("CAST(place & 255 AS INT)"))
        .withColumn("n_before", F.expr(f"least(size, greatest(0, CAST(shiftright(place, 8) & 255 AS INT) - {_SIDE - 1}))"))
        .withColumn("low", F.expr("IF(repeated OR before, 0, n_before)"))
        .withColumn("high", F.expr("IF(repeated OR after, size, n_before)"))
        .filter("high > low")
    )
    settled = staged(
        compared.selectExpr(
            "doc_id", "CAST(shiftright(place, 48) AS SMALLINT) AS version", "start + low AS start", "high - low AS size", "repeated"
        ),
        "repeated-stretches",
    )
    unclear = settled.filter(~F.col("repeated")).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size")).alias("stretches")
    )
    concerned = membership_filter(settled.filter(~F.col("repeated")).select(F.xxhash64("doc_id").alias("id_hash")), "id_hash")
    windows = _with_texts(docs, unclear, "inner", concerned).mapInArrow(_windows, f"key bigint, {place}, known boolean")
    found = windows.repartition("key").withColumn("first", F.min(here).over(anchor)).filter(F.col("known") | (here > F.col("first")))
    return settled.filter("repeated").select(*_PLACE).unionByName(staged(found.select(*_PLACE), "repeated-windows"))


def _with_texts(docs: DataFrame, found: DataFrame, how: str, concerned: np.ndarray | None = None) -> DataFrame:
    """Join stretches to their texts; ``concerned`` is a filter of id hashes that spares other texts the shuffle."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if concerned is not None:
                hashes = batch.column("id_hash").to_numpy().view(np.uint64)
                batch = batch.filter(pa.array(passes(concerned, hashes)))
            yield from _packed([batch])

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_hash")).mapInArrow(
        pack, f"doc_id {id_type}, version smallint, n_bytes bigint, packed binary"
    )
    found = found.withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    same = texts["doc_id"].eqNullSafe(found["found_id"]) & (texts["version"] == found["found_version"])
    return texts.join(found, same, how).select("doc_id", "version", "n_bytes", "packed", "stretches")


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        kept, removed, spans = [], [], []
        for text, stretches in zip(_unpack(batch), batch.column("stretches"), strict=True):
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            if stretches.is_valid:
                starts = stretches.values.field("start").to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + stretches.values.field("size").to_numpy() + WINDOW_BYTES - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("n_bytes"),
                pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()),
                pa.array(kept, pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes left); one row per input row.

    NULL texts count as empty, and texts under 100 bytes stay whole. Rows that
    share an id start together, so equal ones do not remove each other. What is
    left may cut a character that only partly belongs to a repeated run.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    stretches = repeated_windows(docs).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "size")).alias("stretches")
    )
    return _with_texts(docs, stretches, "left").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
