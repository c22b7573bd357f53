"""Encode texts to subword ids with a public SentencePiece vocabulary, and decode them again.

The encoder is a streaming Viterbi search. For every boundary in a text it keeps the last piece of the one best path that
ends there. Only as many boundaries as the longest piece has characters can still matter; as soon as the paths to all of
them run through one boundary, the ids before it are final and leave memory.

What makes a path best depends on the vocabulary. With ``merges`` (the scores are merge ranks) it is the only path whose
neighbouring pieces no merge would change, which gives the ids of byte-pair encoding. With ``unigram`` (the scores are
log-probabilities) it is the path with the largest sum.

No piece holds a space after another character, or a line break, so all paths meet there: the text between two such
places has its own ids. Each distinct one in a stretch of text is searched once, and its ids are copied to where it stands.
Short ones are searched side by side: all of them settle the boundary after their first character, then the next one.

* Null texts have null ids; empty texts have none. Any other text decodes to itself.
* Characters outside the vocabulary, and the sign that the vocabulary writes for a space, become one id for each UTF-8
  byte.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lobbylens.llm.textbytes import segments, text_buffer

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Bytes of text whose distinct words are searched together, and the longest word that is searched side by side with others.
TEXT_BYTES = 4 << 20
SHORT = 24
#: Pairs of pieces that a Python worker knows to stay apart or not; beyond that it starts anew.
KEPT_PAIRS = 1_000_000
#: Rows decoded at a time, which bounds their texts in memory.
ROWS = 256
_BASE, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_POWERS = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(SHORT, _BASE)]))


@dataclass
class Vocabulary:
    """Pieces with their ids and scores, and the ids of single bytes."""

    ids: dict[str, int]
    scores: dict[int, float]
    byte_ids: list[int]
    kind: str = "merges"
    pairs: dict[int, bool] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.kind == "merges":
            self.ids = {piece: k for piece, k in self.ids.items() if self.merged(piece) == [piece]}
        self.names = {k: piece for piece, k in self.ids.items()}
        self.sizes = {k: len(piece) for piece, k in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min(self.scores.values(), default=0.0) - 10
        self.texts = {v: k.replace(SPACE, " ").encode() for k, v in self.ids.items()}
        self.texts |= {v: bytes([k]) for k, v in enumerate(self.byte_ids)}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file whose texts are taken as they are, with a space put before them."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}":
            raise ValueError(f"{path} changes texts before it splits them, so they would not decode to themselves")
        own = range(model.vocab_size())
        plain = [k for k in own if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        ids = {model.id_to_piece(k): k for k in plain}
        if any("\n" in x[1:] or SPACE in x.lstrip(SPACE) for x in ids):
            raise ValueError(f"{path} has pieces that reach over a space or line break")
        scores = {k: model.get_score(k) for k in plain}
        kind = "merges" if all(x == int(x) for x in scores.values()) else "unigram"
        return cls(ids, scores, [model.piece_to_id(f"<0x{k:02X}>") for k in range(256)], kind)

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges, the best-ranked and then the leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(self.ids.get(a + b, -1), -np.inf) for a, b in zip(parts, parts[1:])]
            if (best := max(joined)) == -np.inf:
                break
            k = joined.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fits(self, before: int, piece: int) -> bool:
        """Whether merging leaves the piece with id ``piece`` after the one with id ``before`` as the two are."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        parts = [self.names[before], self.names[piece]]
        known = self.pairs[before << 32 | piece] = self.merged("".join(parts)) == parts
        return known


def best_pieces(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """The ids on the best path through ``text``, each as soon as it is final; -1 - c for a character c without one."""
    find, scores, pairs = vocabulary.ids.get, vocabulary.scores, vocabulary.pairs
    merges, longest, sizes = vocabulary.kind == "merges", vocabulary.longest, vocabulary.sizes
    last, total, done = [-1], [0.0], 0
    for end in range(1, len(text) + 1):
        best, found = -np.inf, -1 - ord(text[end - 1])
        for start in range(max(done, end - longest), end):
            piece = find(text[start:end])
            if piece is None:
                continue
            before = last[start - done]
            if not merges:
                if (score := total[start - done] + scores[piece]) > best:
                    best, found = score, piece
            elif before < 0 or ((fits := pairs.get(before << 32 | piece)) is None and vocabulary.fits(before, piece)) or fits:
                found = piece
                break
        last.append(found)
        if not merges:
            total.append(best if best > -np.inf else total[-1] + vocabulary.unknown)
        if end - done >= 4 * longest or end == len(text):
            ends = {end} if end == len(text) else set(range(end - longest + 1, end + 1))
            while len(ends) > 1:
                at = max(ends)
                ends.remove(at)
                ends.add(at - sizes.get(last[at - done], 1))
            (meet,) = ends
            path, at = [], meet
            while at > done:
                path.append(last[at - done])
                at -= sizes.get(path[-1], 1)
            yield from reversed(path)
            last, total, done = last[meet - done :], total[meet - done :], meet


def _unit_bounds(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where line breaks, signs for a space, and words with the spaces before them start and end in the texts at ``begins``."""
    bounds = np.zeros(len(data) + 1, bool)
    bounds[begins] = bounds[-1] = True
    line, space = data == 0x0A, data == 0x20
    bounds[:-1] |= line
    bounds[1:] |= line
    bounds[1:-1] |= space[1:] & ~space[:-1]
    first, second, third = SPACE.encode()
    sign = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
    bounds[sign] = bounds[sign + 3] = True
    return np.flatnonzero(bounds)


def _prefix_hashes(texts: list[str], length: int) -> np.ndarray:
    """Hashes of the first 0 to ``length`` characters of each text, by number of characters."""
    codes = np.array(texts, f"<U{length}").view(np.uint32).reshape(len(texts), length).T.astype(np.uint64)
    hashes = np.zeros((length + 1, len(texts)), np.uint64)
    for k in range(length):
        hashes[k + 1] = hashes[k] * _BASE + codes[k] + np.uint64(1)
    return hashes


class Encoder:
    """Encodes and decodes text columns."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        names = [x for x in vocabulary.ids if len(x) <= SHORT]
        hashes = _prefix_hashes(names, SHORT)[[len(x) for x in names], np.arange(len(names))]
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array([vocabulary.ids[x] for x in names], np.int64)[order]
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(hashes * _SPREAD) >> np.uint64(44)] = True
        # An unknown character has the number -1 and so the last size.
        self.sizes = np.ones(max(vocabulary.sizes, default=0) + 2, np.int64)
        self.sizes[list(vocabulary.sizes)] = list(vocabulary.sizes.values())
        texts = vocabulary.texts
        self.texts = pa.array([texts.get(k, b"") for k in range(max(texts) + 1)], pa.large_binary())

    def _unit(self, unit: str) -> list[int]:
        own: list[int] = []
        for piece in [-1 - ord(SPACE)] if unit == SPACE else best_pieces(unit.replace(" ", SPACE), self.vocabulary):
            if piece >= 0:
                own.append(piece)
            else:
                own += [self.vocabulary.byte_ids[b] for b in chr(-1 - piece).encode()]
        return own

    def _fitting(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether each of ``pieces`` can follow the one before it; all can follow an unknown character or the start."""
        pairs, places = np.unique(np.where(before < 0, -1, before << 32 | pieces), return_inverse=True)
        known, fits = self.vocabulary.pairs, self.vocabulary.fits
        return np.array([x < 0 or (fits(x >> 32, x & 0xFFFFFFFF) if (own := known.get(x)) is None else own) for x in pairs.tolist()], bool)[places]

    def _side_by_side(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """The last pieces first on the best path through each word, longest words first; -1 for unknown characters, then -2."""
        hashes, every = _prefix_hashes([x.replace(SPACE, "\0").replace(" ", SPACE) for x in words], SHORT), np.arange(len(words))
        last = np.full((SHORT + 1, len(words)), -1, np.int64)
        for end in range(1, lengths.max(initial=0) + 1):
            left = every[: np.searchsorted(-lengths, -end, "right")]
            for start in range(max(0, end - self.vocabulary.longest), end):
                wanted = hashes[end, left] - hashes[start, left] * _POWERS[end - start]
                likely = np.flatnonzero(self.likely[(wanted * _SPREAD) >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, wanted[likely]), len(self.hashes) - 1)
                found = self.hashes[at] == wanted[likely]
                likely, piece = likely[found], self.pieces[at[found]]
                fits = self._fitting(last[start, left[likely]], piece) if start else np.ones(len(piece), bool)
                last[end, left[likely[fits]]] = piece[fits]
                left = np.delete(left, likely[fits])
        path, at = [], lengths.copy()
        while at.any():
            path.append(np.where(at > 0, last[at, every], -2))
            at -= np.where(at > 0, self.sizes[path[-1]], 0)
        return np.array(path, np.int64).reshape(len(path), len(words)).T

    def _search(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct ``units`` end to end, where those of each begin, and how many it has."""
        lengths, merges = pc.utf8_length(units).to_numpy(), self.vocabulary.kind == "merges"
        short = np.flatnonzero((lengths <= SHORT) & merges)
        short = short[np.argsort(-lengths[short], kind="stable")]
        path = self._side_by_side(units.take(pa.array(short)).to_pylist(), lengths[short])
        plain = (path != -1).all(axis=1)
        path, short = path[plain, ::-1], short[plain]
        rest = np.setdiff1d(np.arange(len(units)), short)
        found = [self._unit(x) for x in units.take(pa.array(rest)).to_pylist()]
        order, counts, begins = np.concatenate([short, rest]), np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        counts[order] = [*(path >= 0).sum(axis=1), *map(len, found)]
        begins[order] = np.cumsum(counts[order]) - counts[order]
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts[rest].sum())
        return np.concatenate([path[path >= 0].astype(np.int32), ids]), begins, counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For a range of texts at a time: their ids end to end, and where those of each begin (one number more than texts)."""
        texts = texts.fill_null("")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = text_buffer(spaced)
        for first, last in segments(offsets, TEXT_BYTES):
            part, begins = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            at = _unit_bounds(part, begins)
            units = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(part)])
            units = units.dictionary_encode()
            ids, starts, sizes = self._search(units.dictionary)
            own = units.indices.to_numpy()
            bounds = np.concatenate([[0], np.cumsum(sizes[own])])
            shift = starts[own] - bounds[:-1]
            yield first, last, ids[np.arange(bounds[-1]) + np.repeat(shift, sizes[own])], bounds[np.searchsorted(at, begins)]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for. Ids for control have none."""
        found = self.texts.take(ids.values)
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1][ids.offsets.to_numpy()]
        texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(ends), found.buffers()[2]])
        return pc.if_else(ids.is_null(), None, pc.utf8_slice_codeunits(texts, 1)).cast(pa.string())


_encoders: dict[str, Encoder] = {}


def shared_encoder(spark: SparkSession, path: str | None = None) -> Callable[[], Encoder]:
    """A function for tasks that gives the Python worker's encoder for the model file at ``path``.

    The vocabulary is broadcast: its size is that of the file, whatever the data. ``path`` is by default
    :data:`MODEL_FILE` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encoder() -> Encoder:
        if path not in _encoders:
            _encoders[path] = Encoder(vocabulary.value)
        return _encoders[path]

    return encoder


def encode_texts(docs: DataFrame, text_col: str = "text", model: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (the subword ids of each text) in place of the text, and ``n_tokens``."""
    names = [x for x in docs.columns if x not in (text_col, "ids", "n_tokens")]
    encoder = shared_encoder(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            for first, last, ids, bounds in own.encode(batch[text_col]):
                part = batch.slice(first, last - first)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids), mask=part[text_col].is_null())
                counts = pa.array(np.diff(bounds), pa.int32())
                yield pa.RecordBatch.from_arrays([*(part[x] for x in names), column, counts], [*names, "ids", "n_tokens"])

    schema = docs.select(*names).schema.add("ids", ArrayType(IntegerType())).add("n_tokens", IntegerType())
    return docs.select(*names, text_col).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "text", model: str | None = None) -> DataFrame:
    """``encoded`` with the text that each row's ids stand for."""
    encoder = shared_encoder(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                yield pa.RecordBatch.from_arrays([*(part[x] for x in names), own.decode(part[ids_col])], [*names, text_col])

    names = [x for x in encoded.columns if x != text_col]
    return encoded.select(*names).mapInArrow(decode, encoded.select(*names).schema.add(text_col, "string"))


def encoded_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's subword ids, their number, and the text they decode to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs)).select("doc_id", "n_tokens", "ids", F.col("text").alias("decoded"))
