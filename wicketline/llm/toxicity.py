"""Toxicity scores from class-conditional Kneser-Ney word models.

A class's model gives a word the number of different words it follows in that class, less a
fixed discount, as Kneser-Ney smoothing does; so a text that is copied a thousand times counts
once. The mass taken off goes to a backoff distribution that both classes share, made from the
words of all documents: a word that the labelled texts hardly know is then equally likely in
both classes and says nothing, however rare it is.

A text is cut into passages of ``PASSAGE`` words. The difference of the two log-likelihoods,
divided by the passage's length, is compared between passages; the highest decides, so that a
few insults in a long text are not averaged away. A logistic curve fitted to the labelled texts
turns it into a score.

Punctuation and symbols around a word don't belong to it: an insult with exclamation marks is the
same insult. Words are told apart by 64-bit hash. The model holds the words that follow enough others in the
labelled texts, and only these are counted in the corpus: its size is bounded by the labelled
texts that are learned from, and no other word can pass for one of its words.

Defined results for odd input: null and empty texts get the score of a passage that says
nothing. Labels other than 0 and 1 and missing labels teach nothing; if one class has no text,
every score is 0. Repeated rows add nothing to the class models.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.tables import SLICES, slot_counts
from wicketline.llm.vectors import mixed, pieces, words

PASSAGE = 25
DISCOUNT = 5.0
# Log-likelihood differences of a word up to this size are put down to chance.
CHANCE = 2.0
SHARED = 0.2
# At most this many labelled texts of each class are learned from, chosen by hash of their keys.
LABELLED_TEXTS = 20_000
BINS = 400


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each word is among the sorted ``known`` ones; their number for any other word."""
    at = np.searchsorted(known, hashes)
    return np.where(np.append(known, np.uint64(0))[at] == hashes, at, len(known))


def continuations(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted words, and the number of different words before each in ordinary and in toxic texts.

    ``labelled`` has rows (text, toxic). Numbers up to the discount count as 0, and words that
    have no other number are left out.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column("toxic"), np.uint64)
            for row, data, offsets in pieces(batch.column("text")):
                hashes, ranges = words(data, offsets, trim=True)
                before = np.zeros(len(hashes), np.uint64)
                before[1:] = hashes[:-1]
                before[ranges[:-1][np.diff(ranges) > 0]] = 0
                # The last bit holds the class.
                before = (before & ~np.uint64(1)) | np.repeat(toxic[row : row + len(offsets) - 1], np.diff(ranges))
                once = np.unique(mixed(hashes + mixed(before)), return_index=True)[1]
                columns = [pa.array(x[once].view(np.int64)) for x in (hashes, before)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "before"])

    found = labelled.mapInArrow(pairs, "word long, before long").distinct()
    toxic = F.col("before").bitwiseAND(F.lit(1))
    counts = found.groupBy("word").agg(F.sum(1 - toxic).alias("ordinary"), F.sum(toxic).alias("toxic"))
    rows = counts.where(F.greatest("ordinary", "toxic") > DISCOUNT).toArrow()
    known = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    ordinary, toxic = (rows[name].to_numpy()[order] for name in ("ordinary", "toxic"))
    return known[order], np.where(ordinary > DISCOUNT, ordinary, 0), np.where(toxic > DISCOUNT, toxic, 0)


def corpus_counts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each known word is found in all documents, and last the number of all other words."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _places(shared.value, words(data, offsets, trim=True)[0])

    bits = max(SLICES.bit_length() - 1, len(known).bit_length())
    return slot_counts(docs, places, bits)[: len(known) + 1]


def word_evidence(shared: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per known word, its log-likelihood in toxic texts less that in ordinary ones; last, 0 for all others."""
    backoff = (shared[:-1] + 1) / (shared.sum() + len(shared))
    odds = []
    for counts in (toxic, ordinary):
        own = np.maximum(counts - DISCOUNT, 0)
        odds.append(np.log((1 - SHARED) * own / max(own.sum(), 1) + SHARED * backoff))
    evidence = odds[0] - odds[1]
    return np.append(np.sign(evidence) * np.maximum(np.abs(evidence) - CHANCE, 0), 0).astype(np.float32)


def _strongest(known: np.ndarray, evidence: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Highest mean evidence of a passage in each text; 0 without words."""
    hashes, ranges = words(data, offsets, trim=True)
    out = np.zeros(len(offsets) - 1)
    lengths = np.diff(ranges)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    number = -(-lengths[full] // PASSAGE)
    first = np.concatenate([[0], np.cumsum(number)])
    starts = np.repeat(ranges[full], number) + PASSAGE * (np.arange(first[-1]) - np.repeat(first[:-1], number))
    sums = np.add.reduceat(evidence[_places(known, hashes)], starts, dtype=np.float64)
    out[full] = np.maximum.reduceat(sums / PASSAGE, first[:-1])
    return out


def strongest(docs: DataFrame, known: np.ndarray, evidence: np.ndarray, keep: tuple[str, ...], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``evidence``, that of the most toxic passage of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast((known, evidence))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_strongest(*shared.value, data, offsets) for _, data, offsets in pieces(batch.column("_text"))]
            column = pa.array(np.concatenate([*found, np.zeros(0)]))
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in keep] + [column], [*keep, "evidence"])

    rows = docs.select(*keep, F.col(text).alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(run, f"{kinds}, evidence double")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted counts of both labels."""
    slope, offset = 5.0, -2.0
    weight = toxic + ordinary
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(slope * evidence + offset, -30, 30)))
        gap, bend = toxic - weight * p, weight * p * (1 - p)
        # A small ridge keeps the curve finite where the labels part cleanly.
        h = np.array([[(bend * evidence**2).sum() + 1e-2, (bend * evidence).sum()], [(bend * evidence).sum(), bend.sum() + 1e-2]])
        step = np.linalg.solve(h, [(gap * evidence).sum() - 1e-2 * slope, gap.sum() - 1e-2 * offset])
        slope, offset = slope + np.clip(step[0], -5, 5), offset + np.clip(step[1], -5, 5)
    return float(slope), float(offset)


def train(docs: DataFrame, labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float, float] | None:
    """Fit to ``labelled`` (key, text, toxic) with backoff from all ``docs``; None if a class is missing."""
    rows = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    share = F.create_map(*[F.lit(x) for t, n in size.items() for x in (t, min(1.0, LABELLED_TEXTS / n))])
    chosen = F.pmod(F.xxhash64(F.lit("toxicity"), "key"), F.lit(1 << 30)) < share[F.col("toxic").cast("int")] * (1 << 30)
    rows = rows.where(chosen).select("text", F.col("toxic").cast("long").alias("toxic"))
    known, *counts = continuations(rows)
    evidence = word_evidence(corpus_counts(docs, known), *counts)
    found = strongest(rows, known, evidence, ("toxic",))
    low, high = -2.0, 8.0
    bin_of = F.floor((F.greatest(F.lit(low), F.least(F.lit(high), "evidence")) - low) / (high - low) * BINS)
    bins = found.groupBy(bin_of.alias("bin")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n"), F.avg("evidence").alias("evidence")
    ).toArrow()
    toxic = bins["toxic"].to_numpy().astype(float)
    return known, evidence, *fit_curve(bins["evidence"].to_numpy(), toxic, bins["n"].to_numpy() - toxic)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float, float] | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``score``, from 0 to 1, of every whole text."""
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    known, evidence, slope, offset = model
    found = strongest(docs, known, evidence, keep)
    return found.select(*keep, (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"))
