"""Repeated passages: depth-limited radix sort of all windows of a fixed number of bytes.

Windows are ordered by one digit per pass, most significant first, and never deeper than their
own length. After each pass, windows alone in their group are done: they occur once. Windows
whose whole text equals that of a neighbour are done too: they are repeated. Only groups that
are still undecided go on to the next digit.

The digits are strings inside the window that all its occurrences share:

1. its anchor, the ``GRAM`` bytes with the smallest hash. Neighbouring windows mostly have the
   same anchor, so a run of windows is dealt out as one row;
2. the bytes common to a block of ``BLOCK`` windows that lie alike around the anchor;
3. the window itself.

A pass shuffles hashes and positions, not texts, and reads its groups as a sorted stream, so a
passage that a third of all documents share takes no more memory than any other. The texts are
read again for each digit, joined with the places that are still undecided.

Defined results for odd input: null texts count as empty; a text shorter than a window has no
repeats; repeated rows repeat each other's whole text. Strings are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.storage import sized, stored
from wicketline.llm.vectors import mixed, pieces, prefix_hashes, span_hashes

WINDOW = 200
GRAM = 48
BLOCK = 32
FIELDS = ("digit", "whole", "doc", "start", "count", "lead")
SCHEMA = "digit long, whole long, doc long, start int, count int, lead int"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` consecutive ones, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(onwards[:n], upto[width - 1 : width - 1 + n])


def _columns(digit, whole, doc, start, count, lead) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.int64, np.int32, np.int32, np.int32)
    arrays = [x.view(np.int64) if x.dtype == np.uint64 else x for x in map(np.asarray, (digit, whole, doc, start, count, lead))]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(k, copy=False)) for x, k in zip(arrays, kinds)], list(FIELDS))


def _by_anchor(docs: np.ndarray, data: np.ndarray, offsets: np.ndarray, window: int) -> pa.RecordBatch | None:
    """First digit: runs of windows that share an anchor.

    ``lead`` is how far the anchor lies behind the run's first window.
    """
    lengths = np.diff(offsets)
    if len(data) < window:
        return None
    gram = min(GRAM, window)
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(prefix, at, at + gram)
    # The low bits hold the position: of equal strings in a window, the first is the anchor.
    bits = np.uint64(int(len(data)).bit_length())
    least = _sliding_least((grams >> bits << bits) | at.astype(np.uint64), window - gram + 1)
    inside = np.zeros(len(data) + 1, np.int8)
    long = lengths >= window
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - window + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
    if not len(starts):
        return None
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.concatenate([first, [len(starts)]]))
    start, anchor = starts[first], anchors[first]
    # Equal runs lie alike around their anchor.
    whole = mixed(span_hashes(prefix, start, start + count + window - 1) + (anchor - start).astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    return _columns(grams[anchor], whole, docs[row], start - offsets[row], count, anchor - start)


def _by_block(prefix, doc, base, start, count, lead, window: int) -> pa.RecordBatch:
    """Second digit: blocks of windows with like distances to the anchor, cut to each run."""
    nearest, farthest = (lead - count + 1) // BLOCK, lead // BLOCK
    pieces_of = farthest - nearest + 1
    run = np.repeat(np.arange(len(start)), pieces_of)
    block = np.repeat(farthest, pieces_of) - (np.arange(len(run)) - np.repeat(np.cumsum(pieces_of) - pieces_of, pieces_of))
    anchor = start[run] + lead[run]
    last = anchor - block * BLOCK
    low = np.maximum(start[run], last - BLOCK + 1)
    high = np.minimum(start[run] + count[run] - 1, last)
    at = base[run]
    digit = span_hashes(prefix, at + last, at + last - BLOCK + 1 + window)
    whole = span_hashes(prefix, at + low, at + high + window)
    # A block cut short differs from every other one, so its windows are looked at singly.
    short = high - low + 1 < BLOCK
    own = doc[run].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + low.astype(np.uint64)
    whole[short] = mixed(whole[short] + mixed(own[short]))
    return _columns(digit, whole, doc[run], low, high - low + 1, anchor - low)


def _by_window(prefix, doc, base, start, count, lead, window: int) -> pa.RecordBatch:
    """Last digit: every window by itself."""
    run = np.repeat(np.arange(len(start)), count)
    at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    text = span_hashes(prefix, base[run] + at, base[run] + at + window)
    return _columns(text, text, doc[run], at, np.ones(len(run), np.int32), np.zeros(len(run), np.int32))


def _sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle sorted rows: repeated ones are marked, single ones dropped, undecided ones kept.

    A row is repeated if its neighbour has the same digit and whole text. Of each whole text one
    row stays undecided if its digit has other whole texts too. One row of each kind is held
    back between batches, which is all the state there is.
    """

    def batch_of(rows: np.ndarray, repeated: bool) -> pa.RecordBatch:
        columns = [pa.array(rows[:, i]) for i in (2, 3, 4, 5)] + [pa.array(np.full(len(rows), repeated))]
        return pa.RecordBatch.from_arrays(columns, ["doc", "start", "count", "lead", "repeated"])

    none = np.zeros((0, len(FIELDS)), np.int64)
    held, held_given = none, False
    head, head_given = none, False
    for batch in batches:
        new = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)
        if not len(new):
            continue
        rows = np.concatenate([held, new])
        same = (rows[1:, :2] == rows[:-1, :2]).all(1)
        repeated = np.zeros(len(rows), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        give = repeated.copy()
        if len(held) and held_given:
            give[0] = False
        yield batch_of(rows[give], True)
        held, held_given = rows[-1:], bool(repeated[-1])
        # The first row of each whole text, after the one held back from the batches before.
        first = np.concatenate([[not len(head)], ~same])[-len(rows) :]
        heads = np.concatenate([head, rows[first]])
        alike = heads[1:, 0] == heads[:-1, 0]
        undecided = np.zeros(len(heads), bool)
        undecided[1:] |= alike
        undecided[:-1] |= alike
        give = undecided.copy()
        if len(head) and head_given:
            give[0] = False
        yield batch_of(heads[give], False)
        kept_given = head_given if len(heads) == 1 and len(head) else False
        head, head_given = heads[-1:], bool(undecided[-1]) or kept_given


def sort_by_digit(rows: DataFrame) -> DataFrame:
    """One pass: gather rows by digit, order them inside by whole text and settle them."""
    dealt = rows.repartition("digit").sortWithinPartitions("digit", "whole")
    return dealt.mapInArrow(_sift, "doc long, start long, count long, lead long, repeated boolean")


def _listed(rows: DataFrame) -> DataFrame:
    """(doc, places): each document's runs in order, packed into one number per run."""
    packed = F.shiftleft("start", 24).bitwiseOR(F.shiftleft("count", 12)).bitwiseOR(F.col("lead"))
    return rows.groupBy("doc").agg(F.sort_array(F.collect_set(packed)).alias("places"))


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join each document with its list of runs, which is broadcast if it is short enough."""
    places = stored(places, "repeat-places")
    size = places.agg(F.sum(F.size("places") + 1)).first()[0] or 0
    return docs.join(sized(places, size // 4), "doc", how)


def _lists(batch: pa.RecordBatch, row: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in the lists of some rows of a batch, and the row of each."""
    lists = batch.column("places").slice(row, rows)
    of_row = np.repeat(np.arange(rows), np.array(lists.value_lengths().fill_null(0), np.int64))
    return of_row, np.array(lists.flatten(), np.int64)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs that follow each other; each list then holds a start and an end in turn."""
    for batch in batches:
        of_row, packed = _lists(batch, 0, batch.num_rows)
        start = packed >> 24
        end = start + ((packed >> 12) & 0xFFF)
        opens = np.ones(len(start), bool)
        opens[1:] = (start[1:] != end[:-1]) | (of_row[1:] != of_row[:-1])
        at = np.flatnonzero(opens)
        closes = np.append(at[1:], len(start))[: len(at)] - 1
        bounds = np.stack([start[at], end[closes]], 1).ravel()
        sizes = 2 * np.bincount(of_row[at], minlength=batch.num_rows)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(bounds))], ["doc", "places"]
        )


def _next_digit(docs: DataFrame, open_rows: DataFrame, digit: Callable, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("doc"), np.int64)
            for row, data, offsets in pieces(batch.column("text")):
                of_row, packed = _lists(batch, row, len(offsets) - 1)
                start, count, lead = packed >> 24, (packed >> 12) & 0xFFF, packed & 0xFFF
                if len(start):
                    yield digit(prefix_hashes(data), names[row + of_row], offsets[of_row], start, count, lead, window)

    return _with_places(docs, _listed(open_rows), "inner").select("doc", "text", "places").mapInArrow(run, SCHEMA)


def named(docs: DataFrame, key: str, text: str) -> DataFrame:
    """key, whole text and a 64-bit name that only equal rows share."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(F.col(key), whole).alias("doc"))


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, start, count, lead) of the runs of windows found elsewhere too; ``docs`` from ``named``."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("doc"), np.int64)
            for row, data, offsets in pieces(batch.column("text")):
                found = _by_anchor(names[row : row + len(offsets) - 1], data, offsets, window)
                if found is not None:
                    yield found

    passed = stored(sort_by_digit(docs.select("doc", "text").mapInArrow(anchors, SCHEMA)), "repeats-by-anchor")
    done = passed.where("repeated")
    for digit, purpose in ((_by_block, "repeats-by-block"), (_by_window, "repeats-by-window")):
        passed = stored(sort_by_digit(_next_digit(docs, passed.where("not repeated"), digit, window)), purpose)
        done = done.union(passed.where("repeated"))
    return done.drop("repeated")


def remove(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document with every repeated window's bytes taken out.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes. Cuts
    can fall inside a character, so the result is binary.
    """
    whole = named(docs, key, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                rows = len(offsets) - 1
                of_row, bounds = _lists(batch, row, rows)
                bounds = bounds + offsets[of_row]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, bounds[::2], 1)
                np.add.at(change, bounds[1::2] + window - 1, -1)
                cut = np.cumsum(change[:-1]) > 0
                removed = np.concatenate([[0], np.cumsum(cut)])
                opens = cut.copy()
                opens[1:] &= ~cut[:-1]
                at = offsets[:-1][np.diff(offsets) > 0]
                opens[at] = cut[at]
                spans = np.concatenate([[0], np.cumsum(opens)])
                kept = data[~cut].tobytes()
                bounds = (offsets - removed[offsets]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").slice(row, rows), pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])),
                        pa.array(np.diff(spans[offsets])),
                        pa.BinaryArray.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(kept)]),
                    ],
                    ["key", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind = whole.schema["key"].dataType.simpleString()
    runs = _listed(repeated_runs(whole, window)).mapInArrow(_merged, "doc long, places array<long>")
    rows = _with_places(whole, runs, "left").select("key", "text", "places")
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
