"""Encode texts with a SentencePiece BPE model and decode them again, in numpy.

The ids are those of the sentencepiece library. Instead of merging pairs word by
word, a Viterbi pass finds them for all distinct words at once. It rests on a
property of BPE: the encoding of a word's first k characters ends in exactly one
piece, the one that may follow the encoding of what comes before it. So position
by position, each word's substrings are looked up among the pieces by hash, the
longest piece that may stand there is kept as a back pointer, and the pieces are
read off from the end.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from lakeward.llm import textscan
from lakeward.llm.textscan import RangeHashes, TextBlock, text_blocks

SPACE = 0x2581  # how pieces write a space
_FILTER_BITS = 20
_CACHED_WORDS = 1 << 18
_TABLE_CELLS = 1 << 20  # a word of n characters takes n + 1
_BLOCK_BYTES = 1 << 19  # encoding takes some hundred times the memory of a block


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places starts[0] .. starts[0] + lengths[0] - 1, starts[1] .., one after the other."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def _merged_spaces(n: int, sizes: set[int]) -> list[int]:
    """How n spaces are merged, given the sizes for which there are pieces."""
    parts = [1] * n
    while True:
        at = next((k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in sizes), None)
        if at is None:
            return parts
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


class PieceCodec:
    """The tables of one model; small (a few MB), so tasks get them as they are.

    Pieces are numbered by rank here: single characters first, then merged
    pieces in the order in which BPE merges them.
    """

    def __init__(self, model_path: str) -> None:
        model = model_format.ModelProto()
        with open(model_path, "rb") as file:
            model.ParseFromString(file.read())
        if model.trainer_spec.model_type != model_format.TrainerSpec.BPE or model.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models without text normalisation are supported")
        kinds = model_format.ModelProto.SentencePiece
        normal = [(p.piece, -p.score, k) for k, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        byte_ids = [k for k, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        if len(byte_ids) != 256:
            raise ValueError("the model has to spell unknown characters in bytes")
        self.byte_ids = np.array(byte_ids)

        # Runs of spaces are merged last, and from the left.
        space = chr(SPACE)
        runs = {len(text): k for text, _, k in normal if text == space * len(text)}
        worst = max(cost for _, cost, _ in normal)
        widest = max(runs)
        if _merged_spaces(2 * widest, set(runs)) != [widest, widest] or any(
            cost != worst for text, cost, _ in normal if len(text) > 1 and text == space * len(text)
        ):
            raise ValueError("the model merges spaces in an order that is not supported")
        self.space = runs[1]
        # For a run of n spaces, the piece that begins at each of them, or -1.
        self.space_runs = np.full((widest + 1, widest), -1)
        for n in range(1, widest + 1):
            at = 0
            for size in _merged_spaces(n, set(runs)):
                self.space_runs[n, at] = runs[size]
                at += size

        words = sorted((p for p in normal if len(p[0]) == 1 or p[0].strip(space)), key=lambda p: (len(p[0]) > 1, p[1]))
        self._find_merges([text for text, _, _ in words])
        self.ids = np.array([k for _, _, k in words])
        self.longest = max(len(text) for text, _, _ in words)
        texts = [text for rank, (text, _, _) in enumerate(words) if self.reachable[rank]]
        codes, lengths = _code_points("".join(texts)), np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        hashes = self._hashes(codes).of(ends - lengths, ends)
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], np.flatnonzero(self.reachable)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        inner = np.ones(len(codes), dtype=bool)
        inner[ends - 1] = False
        at = np.flatnonzero(inner)
        self.neighbours = np.unique(codes[at].astype(np.uint64) << np.uint64(32) | codes[at + 1])

        # What each id reads as.
        read = [
            bytes([byte_ids.index(k)]) if p.type == kinds.BYTE else p.piece.replace(space, " ").encode() if p.type == kinds.NORMAL
            else b" \xe2\x81\x87 " if p.type == kinds.UNKNOWN else b""
            for k, p in enumerate(model.pieces)
        ]
        self.read_bytes = np.frombuffer(b"".join(read), dtype=np.uint8)
        self.read_ends = np.cumsum([len(r) for r in read])

    @staticmethod
    def _hashes(codes: np.ndarray) -> RangeHashes:
        return RangeHashes(textscan.mix(codes.astype(np.uint64)))

    def _find_merges(self, texts: list[str]) -> None:
        """For each piece the two pieces it is merged from; a piece that merging never gives has none."""
        rank = {text: k for k, text in enumerate(texts)}
        n = len(texts)
        self.left, self.right = np.arange(n), np.arange(n)
        self.reachable = np.array([len(t) == 1 for t in texts])
        merged: dict[tuple[int, int], int] = {}
        left, right = list(range(n)), list(range(n))

        def adjacent(a: int, b: int) -> bool:
            limit = n
            while True:
                if merged.get((a, b), n) < limit:
                    return False
                # Undo the later of the two merges and look at the seam again.
                if (a > b and left[a] != a) or left[b] == b:
                    if left[a] == a:
                        return True
                    limit, a = a, right[a]
                else:
                    limit, b = b + 1, left[b]

        for k, text in enumerate(texts):
            for cut in range(1, len(text)):
                a, b = rank.get(text[:cut], n), rank.get(text[cut:], n)
                if a < k and b < k and self.reachable[a] and self.reachable[b] and adjacent(a, b):
                    merged[a, b] = k
                    left[k], right[k] = a, b
                    self.reachable[k] = True
                    break
        self.left, self.right = np.array(left), np.array(right)
        pairs = sorted((a << 32 | b, k) for (a, b), k in merged.items())
        self.pairs, self.merged = np.array([p for p, _ in pairs]), np.array([k for _, k in pairs])

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Would BPE leave pieces a and b next to each other, and not merge across their seam?"""
        n = len(self.left)
        result = np.ones(len(a), dtype=bool)
        live, limit = np.arange(len(a)), np.full(len(a), n)
        while len(live):
            pair = a << 32 | b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            crossed = (self.pairs[at] == pair) & (self.merged[at] < limit)
            result[live[crossed]] = False
            simple_a, simple_b = self.left[a] == a, self.left[b] == b
            go = ~crossed & ~(simple_a & simple_b)
            undo_a = ((a > b) & ~simple_a) | simple_b
            a, b, limit = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go], np.where(undo_a, a, b + 1)[go]
            live = live[go]
        return result

    def _solve(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words: all in a row, and how many each word has. A character without a piece is -1 - its code."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        hashes, pieces, places, first = self._hashes(codes), [], [], 0
        while first < len(starts):
            # Words of about the same length advance together, as many as the tables have room for.
            stop = first + max(1, _TABLE_CELLS // (int(lengths[first]) + 1))
            some = slice(first, stop)
            self._advance(codes, hashes, starts[some], lengths[some], order[some], pieces, places)
            first = stop
        if not pieces:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        place = np.concatenate(places)
        in_order = np.argsort(place)
        return np.concatenate(pieces)[in_order], np.bincount(place >> 32, minlength=len(starts))

    def _advance(
        self, codes: np.ndarray, hashes: RangeHashes, starts: np.ndarray, lengths: np.ndarray, names: np.ndarray,
        pieces: list[np.ndarray], places: list[np.ndarray],
    ) -> None:
        """Solve words given longest first; add their pieces, and where each stands: the word's name, then its end."""
        size = int(lengths[0])
        last = np.full((size + 1, len(starts)), -1, dtype=np.int64)  # the piece that ends here
        back = np.ones((size + 1, len(starts)), dtype=np.int32)  # and its length
        active = np.searchsorted(-lengths, -np.arange(size + 1), "right")
        for end in range(1, size + 1):
            open_ = np.arange(active[end])
            for length in range(min(end, self.longest), 0, -1):
                at = starts[open_] + end
                found = hashes.of(at - length, at)
                maybe = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
                found = found[maybe]
                place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
                exact = self.hashes[place] == found
                maybe, piece = maybe[exact], self.ranks[place[exact]]
                if end > length:
                    before = last[end - length, open_[maybe]]
                    fits = before < 0
                    fits[~fits] = self._may_follow(before[~fits], piece[~fits])
                    maybe, piece = maybe[fits], piece[fits]
                last[end, open_[maybe]], back[end, open_[maybe]] = piece, length
                open_ = np.delete(open_, maybe)
                if not len(open_):
                    break
        ends, words = lengths.astype(np.int64), np.arange(len(starts))
        while len(words):
            piece = last[ends, words]
            pieces.append(np.where(piece < 0, -1 - codes[starts[words] + ends - 1].astype(np.int64), piece))
            places.append(names[words] << 32 | ends)
            ends = ends - back[ends, words]
            words, ends = words[ends > 0], ends[ends > 0]

    def encoder(self) -> Encoder:
        return Encoder(self)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of rows of ids; bytes that are no UTF-8 become replacement characters."""
        starts = np.append(0, self.read_ends)[ids]
        sizes = self.read_ends[ids] - starts
        data = self.read_bytes[_ragged(starts, sizes)].tobytes()
        row_ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts)] if len(counts) else []
        texts, at = [], 0
        for end in row_ends:
            texts.append(data[at:end].decode("utf-8", "replace").removeprefix(" "))
            at = end
        return texts


class Encoder:
    """Encodes blocks of texts, and remembers the words of earlier blocks."""

    def __init__(self, codec: PieceCodec) -> None:
        self.codec = codec
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts = self.counts = self.pieces = np.zeros(0, dtype=np.int64)

    def _learn(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        pieces, counts = self.codec._solve(codes, starts[new], lengths[new])
        begins = len(self.pieces) + np.cumsum(counts) - counts
        self.pieces = np.concatenate([self.pieces, pieces])
        known = np.concatenate([self.known, hashes[new]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.starts = np.concatenate([self.starts, begins])[order]
        self.counts = np.concatenate([self.counts, counts])[order]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, one after the other, and how many each row has."""
        codec, n = self.codec, len(block)
        heads = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
        sizes = np.diff(heads[block.offsets])
        codes = _code_points(block.data.tobytes().decode("utf-8", "replace"))
        codes = np.where(codes == 32, SPACE, codes)
        # Every text that is not empty begins with a space.
        codes = np.insert(codes, heads[block.offsets[:-1]][sizes > 0], SPACE)
        sizes = sizes + (sizes > 0)
        if not len(codes):
            return np.zeros(0, dtype=np.int64), np.zeros(n, dtype=np.int64)
        # A word ends between characters that no piece has side by side.
        pairs = codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:]
        at = np.minimum(np.searchsorted(codec.neighbours, pairs), len(codec.neighbours) - 1)
        begins = np.append(True, codec.neighbours[at] != pairs)
        row_starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        begins[row_starts] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(codes)))
        hashes, first, occurrence = np.unique(codec._hashes(codes).of(starts, starts + lengths), return_index=True, return_inverse=True)
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        self._learn(hashes, codes, starts[first], lengths[first])
        slots = np.searchsorted(self.known, hashes)[occurrence]
        counts = self.counts[slots]
        pieces = self.pieces[_ragged(self.starts[slots], counts)]
        rows = np.repeat(np.searchsorted(np.cumsum(sizes), starts, "right"), counts)
        return self._spelled(pieces, rows, n)

    def _spelled(self, pieces: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Final ids: unknown characters in bytes, and neighbouring spaces as one piece."""
        codec = self.codec
        known = pieces >= 0
        ids = np.where(known, codec.ids[np.maximum(pieces, 0)], pieces)
        if not known.all():
            codes, which = np.unique(-1 - pieces[~known], return_inverse=True)
            spelled = [chr(c).encode("utf-8", "replace") for c in codes]
            lengths = np.array([len(s) for s in spelled])
            repeats = np.ones(len(ids), dtype=np.int64)
            repeats[~known] = lengths[which]
            unknown = np.repeat(~known, repeats)
            ids, rows = np.repeat(ids, repeats), np.repeat(rows, repeats)
            every = np.frombuffer(b"".join(spelled), dtype=np.uint8)
            ids[unknown] = codec.byte_ids[every[_ragged((np.cumsum(lengths) - lengths)[which], lengths[which])]]
        space = ids == codec.space
        begins = ~space
        begins[0] = True
        begins[1:] |= ~space[:-1] | (rows[1:] != rows[:-1])
        run_starts = np.flatnonzero(begins)
        run_lengths = np.diff(np.append(run_starts, len(ids)))
        within = np.arange(len(ids)) - np.repeat(run_starts, run_lengths)
        left = np.repeat(run_lengths, run_lengths) - within
        widest = codec.space_runs.shape[1]
        place = within % widest
        ids = np.where(space, codec.space_runs[np.minimum(left + place, widest), place], ids)
        kept = ids >= 0
        return ids[kept], np.bincount(rows[kept], minlength=n)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """doc_id, ``ids``, and ``restored``: decoding them gives the text again.

    A NULL or empty text has no ids. The model's own sign for a space, written in
    a text, is read as a space, so such a text is not restored. One row per input row.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec.encoder()
        for block in text_blocks(batches, size=_BLOCK_BYTES):
            ids, counts = encoder.encode(block)
            source = block.data.tobytes()
            restored = [
                text.encode() == source[a:b]
                for text, a, b in zip(codec.decode(ids, counts), block.offsets[:-1], block.offsets[1:], strict=True)
            ]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), lists, pa.array(restored, pa.bool_())], names=["doc_id", "ids", "restored"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, ids array<int>, restored boolean")


def decode(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """doc_id and ``text`` from doc_id and ``ids``; NULL ids give an empty text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            counts = np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            texts = codec.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(scan, f"doc_id {id_type}, text string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """The token ids of every document, with a check that they decode to the same text."""
    encoded = encode(spark.read.parquet(f"{tables}/documents.parquet"), PieceCodec(default_model()))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "restored")
