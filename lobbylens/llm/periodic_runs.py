"""Find stretches of text that repeat themselves, such as a phrase pasted forty times, and cut them to one copy.

A run is a stretch of words with smallest period q (words q apart are equal) that is at least :data:`COPIES` periods and
:data:`LEAST_WORDS` words long and that no neighbouring word extends.

Periods below :data:`FIRST_SCALE` are found by comparing every word with the one q words on. Longer ones come from string
synchronising sets at scales t = 8, 16, 32, ...: a position belongs to the set if, among the t + 1 windows of t words that
start from it on, the one with the smallest hash is the first or the last. That depends on the 2t words from the position on
alone, so a run's positions return in each of its periods. The next position with an equal context proposes their distance
as a period of t to 2t - 1 words, and the proposal is extended as far as it holds. Windows with a period of at most t/4 are
left out of the sets, which would otherwise be dense there; the runs found before cover them.

* Word sequences are known by 64-bit hashes. Work for n words grows as n log n, whatever the text repeats.
* A null or empty text has no words and no runs, and comes back empty. Other columns pass through; columns named like the
  results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lobbylens.llm.textbytes import mixed, segments, text_buffer, words

COPIES = 4
LEAST_WORDS = 6
FIRST_SCALE = 8
#: Bytes of text searched at a time. A longer text is searched alone.
TEXT_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64(np.iinfo(np.uint64).max)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_TYPE = StructType().add("start", "long").add("length", "long").add("period", "long")


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Sequences:
    """Compares word sequences of any length by sums of word hashes times powers, for the texts in ``bounds``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        counts = np.diff(bounds)
        self.begin, self.end = np.repeat(bounds[:-1], counts), np.repeat(bounds[1:], counts)
        self.powers, self.inverse = (_powers(x, len(hashes) + 1) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1])])

    def hashed(self, at: np.ndarray, length: int) -> np.ndarray:
        """One hash for the ``length`` words from each position on."""
        return mixed((self.sums[at + length] - self.sums[at]) * self.inverse[at])

    def common(self, low: np.ndarray, high: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``low`` and ``high`` on (or before them, if ``back``) are equal, ``most`` at most."""
        found = np.zeros(len(low), np.int64)
        factor = self.powers[high - low]
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            open_ = np.flatnonzero(found + step <= most)
            a, b = (x[open_] - found[open_] - step if back else x[open_] + found[open_] for x in (low, high))
            equal = (self.sums[a + step] - self.sums[a]) * factor[open_] == self.sums[b + step] - self.sums[b]
            found[open_[equal]] += step
        return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` + 1 neighbouring values, for a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:-1], values[1:])


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the given stretches."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _short_periods(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    end = np.repeat(bounds[1:], np.diff(bounds))
    for period in range(1, min(FIRST_SCALE, len(hashes))):
        equal = np.zeros(len(hashes) + 2, np.int8)
        whole = len(hashes) - period
        equal[1 : whole + 1] = (hashes[:-period] == hashes[period:]) & (np.arange(period, len(hashes)) < end[:whole])
        steps = np.diff(equal)
        starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) + period
        long = ends - starts >= max(LEAST_WORDS, COPIES * period)
        yield starts[long], ends[long], np.full(long.sum(), period)


def _long_periods(texts: _Sequences, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs with a period from ``scale`` to twice as much, proposed by the synchronising set without ``periodic`` windows."""
    size = len(texts.end)
    windows = np.full(size, _NONE)
    whole = np.flatnonzero((np.arange(size) + scale <= texts.end) & ~periodic)
    windows[whole] = texts.hashed(whole, scale)
    least = _least(windows, scale)
    at = np.arange(len(least))
    chosen = ((least == windows[: len(least)]) | (least == windows[scale:])) & (least != _NONE)
    at = np.flatnonzero(chosen & (at + 2 * scale <= texts.end[: len(least)]))
    contexts = texts.hashed(at, 2 * scale)
    order = np.argsort(contexts, kind="stable")
    low, high = at[order][:-1], at[order][1:]
    near = (contexts[order][1:] == contexts[order][:-1]) & (high < texts.end[low]) & (high - low >= scale) & (high - low < 2 * scale)
    low, high = low[near], high[near]
    starts = low - texts.common(low, high, low - texts.begin[low], back=True)
    ends = high + texts.common(low, high, texts.end[low] - high, back=False)
    long = ends - starts >= COPIES * (high - low)
    return starts[long], ends[long], (high - low)[long]


def runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start, then period, in the word hashes of texts that begin at ``bounds``."""
    found = list(_short_periods(hashes, bounds))
    scale, longest = FIRST_SCALE, np.diff(bounds).max(initial=0)
    while COPIES * scale <= longest:
        # Only texts that can hold a run of this scale are looked at.
        counts = np.diff(bounds)
        kept = counts >= COPIES * scale
        looked = np.repeat(kept, counts)
        places, moved = np.flatnonzero(looked), np.cumsum(looked) - 1
        own = _Sequences(hashes[places], np.concatenate([[0], np.cumsum(counts[kept])]))
        starts, ends, periods = (np.concatenate(x) for x in zip(*found))
        small = (COPIES * periods <= scale) & (ends - starts >= scale) & looked[starts]
        periodic = _covered(len(places), moved[starts[small]], moved[ends[small] - 1] + 2 - scale)
        starts, ends, periods = _long_periods(own, scale, periodic)
        found.append((places[starts], places[ends - 1] + 1, periods))
        scale *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    starts, ends, periods = (np.concatenate(x) for x in zip(*found))
    # A multiple of a run's period describes the same stretch, so each stretch keeps its smallest.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    first = (np.diff(starts, prepend=-1) != 0) | (np.diff(ends, prepend=-1) != 0)
    starts, ends, periods = starts[first], ends[first], periods[first]
    order = np.lexsort((periods, starts))
    return starts[order], ends[order], periods[order]


def _searched(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Word counts, runs, the strongest run and what is left of each text."""
    own = words(texts)
    bounds = own.bounds
    starts, ends, periods = runs(own.hashes, bounds)
    gone = _covered(len(own.hashes), starts + periods, ends)
    text = np.searchsorted(bounds, starts, "right") - 1
    upto = np.searchsorted(text, np.arange(len(texts) + 1))
    lengths = ends - starts
    parts = [pa.array(x) for x in (starts - bounds[text], lengths, periods)]
    listed = pa.StructArray.from_arrays(parts, fields=list(_RUN))
    # Ratios of counts below 2**26 differ by more than a double's rounding, so equal quotients are equal ratios.
    best = np.lexsort((periods, starts, -(lengths / periods), text))[np.minimum(upto[:-1], max(0, len(text) - 1))] if len(text) else upto[:-1]
    strongest = listed.take(pa.array(best, mask=upto[1:] == upto[:-1]))
    left, cut = [], np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
    for k, whole in enumerate(texts):
        kept = (whole.as_py() or "").encode().split()
        if cut[k]:
            kept = [word for word, drop in zip(kept, gone[bounds[k] : bounds[k + 1]].tolist()) if not drop]
        left.append(b" ".join(kept).decode())
    return pa.array(own.counts), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), listed), strongest, pa.array(left, pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every run cut to its first period and the kept words joined by one space.

    Adds ``n_words`` (before), ``runs`` (start in words, length and period of each, by start, then period) and
    ``strongest``, the run with the most periods, or null.
    """
    names = [x for x in docs.columns if x not in (text_col, "n_words", "runs", "strongest")]
    results = ["n_words", "runs", "strongest", text_col]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in segments(text_buffer(batch[text_col])[1], TEXT_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*(part[x] for x in names), *_searched(part[text_col])], [*names, *results])

    schema = docs.select(*names).schema.add("n_words", "long").add("runs", ArrayType(_RUN_TYPE))
    schema = schema.add("strongest", _RUN_TYPE).add(text_col, "string")
    return docs.select(*names, text_col).mapInArrow(collapse, schema)


def run_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the strongest one, and SHA-256 digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select(id_col, text_col), text_col)
    line = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    best = F.col("strongest")
    return found.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2(text_col, 256).alias("collapsed_sha256"),
    )
