"""Near duplicates: an exact join on the Jaccard similarity of word shingles.

Shingles are ordered from rare to common by counts over all documents. Two sets that are
similar enough must share one of their first few shingles in that order, so documents only
meet there. Length and positional filters drop pairs whose sizes or places rule out enough
overlap. Parity sketches drop short sets that differ too much, as they meet, and a suffix
filter those that differ too much within parts of the hash range.
The rest is verified once per pair on the whole texts.

Documents with equal sets form a class and take part once. Within large groups of near
duplicates, not every pair has to be compared to find the groups: in the first rounds, each
shared shingle's documents are only compared with a few pivots, and groups found so far are
merged. Where all but one of a shingle's documents were pivots, all its pairs have been compared.
The last round compares all pairs at the other shingles that are still in different groups. So no
link between groups is missed, and no group costs the square of its size.

Defined results for odd input: null and empty texts have no shingles and are linked with
nothing; so are rows with a null key, whose component is null. Repeated rows belong to one
class. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketline.llm.components import components
from wicketline.llm.storage import sized, stored
from wicketline.llm.tables import slot_counts
from wicketline.llm.vectors import mixed, pieces, words

WORDS = 5
PERCENT = 80
BITS = 18
# Pivots per shingle in each round before the last: the fewer documents are left, the more.
PIVOTS = (1, 4, 32)
# Odd factors that tell the places in a shingle apart.
FACTORS = np.array([pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64) for k in range(WORDS)], np.uint64)
CACHED_SETS = 2000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    hashes, ranges = words(data, offsets)
    windows = max(0, len(hashes) - WORDS + 1)
    sums = np.zeros(windows, np.uint64)
    for k in range(WORDS):
        sums += hashes[k : k + windows] * FACTORS[k]
    sums = mixed(sums)
    for start, end in zip(ranges[:-1], ranges[1:]):
        if end - start >= WORDS:
            yield np.unique(sums[start : end - WORDS + 1])
        elif end > start:
            few = hashes[start:end] * FACTORS[: end - start]
            yield mixed(np.array([few.sum() + np.uint64(end - start)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def _shingle_slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _slots(np.concatenate([*shingle_sets(data, offsets), np.zeros(0, np.uint64)]))


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; None for the empty set."""
    return int(mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def profile(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall into each of 256 parts of the hash range; None if that takes over 16 bits."""
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256)
    return counts.astype(np.uint16).tobytes() if counts.max() < 1 << 16 else None


def sketch(shingles: np.ndarray) -> np.ndarray:
    """256 bits that say of each part of the hashes whether it has an odd number of shingles.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefixes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: key, set, size and its first shingles, rare ones first."""
    counts = docs.sparkSession.sparkContext.broadcast(slot_counts(docs, _shingle_slots, BITS, text).astype(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                sets, sizes, firsts, profiles, sketches = [], [], [], [], []
                for shingles in shingle_sets(data, offsets):
                    size = len(shingles)
                    # Equal counts keep the order of the hashes, so all texts share one order.
                    order = np.argsort(counts.value[_slots(shingles)], kind="stable")
                    sets.append(set_id(shingles))
                    sizes.append(size)
                    profiles.append(profile(shingles))
                    sketches.append(sketch(shingles))
                    firsts.append(shingles[order[: size - (PERCENT * size + 99) // 100 + 1]].view(np.int64))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(x) for x in firsts])]).astype(np.int32)),
                    pa.array(np.concatenate(firsts)),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(row, len(sets)), pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), lists,
                     pa.array(profiles, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
                    ["key", "set", "size", "first", "profile", "sketch"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, set long, size long, first array<long>, profile binary, sketch array<long>")


def _only_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by their first column, those whose value there is found more than once."""
    held, given = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([held, batch] if held else [batch]).combine_chunks()
        value = rows.column(0).to_numpy()
        same = value[1:] == value[:-1]
        keep = np.zeros(len(value), bool)
        keep[1:] |= same
        keep[:-1] |= same
        held, last = batch.slice(batch.num_rows - 1), bool(keep[-1])
        if given:
            keep[0] = False
        # The last row comes again before the next batch; it is passed on only once.
        given = last
        yield from rows.filter(pa.array(keep)).to_batches()


def shared_shingles(classes: DataFrame) -> DataFrame:
    """(shingle, set, size, place) of the first shingles that more than one class has.

    Most first shingles are nobody else's. All of them move here, so they carry only a few numbers.
    """
    rows = classes.select(F.posexplode("first").alias("place", "shingle"), "set", "size")
    rows = rows.select("shingle", "set", F.col("size").cast("int").alias("size"), "place")
    schema = "shingle long, set long, size int, place int"
    return rows.repartition("shingle").sortWithinPartitions("shingle", "set").mapInArrow(_only_shared, schema)


MEMBER = ("set", "size", "place", "sketch", "root")


def _may_link() -> Column:
    """Length, positional and parity filters for two sets that meet at a shingle, taken as the first they share.

    Linked sets also meet at the first shingle they share, and all that they share lies from there
    on. So this drops no link, and most pairs pass at one shingle instead of at many. The other
    set's columns start with ``o_``.
    """
    size, other_size = F.col("size"), F.col("o_size")
    long_enough = 100 * F.least(size, other_size) >= PERCENT * F.greatest(size, other_size)
    overlap = F.least(size - F.col("place"), other_size - F.col("o_place"))
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("o_sketch")[i])) for i in range(4))
    return (
        long_enough
        & ((100 + PERCENT) * overlap >= PERCENT * (size + other_size))
        & ((100 + PERCENT) * differing <= (100 - PERCENT) * (size + other_size))
    )


def suffix_filter(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets can overlap enough, judged by part of the hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("profile_a").to_pylist(), batch.column("profile_b").to_pylist()):
                x, y = (np.frombuffer(p or b"", np.uint16).astype(np.int64) for p in (a, b))
                keep.append(
                    a is None or b is None
                    or (100 + PERCENT) * int(np.minimum(x, y).sum()) >= PERCENT * int(x.sum() + y.sum())
                )
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    profiles = classes.select("set", "profile")
    rows = pairs.join(profiles.toDF("a", "profile_a"), "a").join(profiles.toDF("b", "profile_b"), "b")
    return rows.select("a", "b", "profile_a", "profile_b").mapInArrow(run, "a long, b long")


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose similarity reaches the threshold; ``texts`` has (set, text)."""
    rows = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: OrderedDict[int, np.ndarray] = OrderedDict()

        def shingles(name: int, text: pa.Scalar) -> np.ndarray | None:
            """The set of that name; None for another text that came under the same key."""
            found = known.get(name)
            if found is None:
                _, data, offsets = next(pieces(pa.array([text.as_py()], pa.large_string())))
                found = next(shingle_sets(data, offsets))
                if set_id(found) != name:
                    return None
                if len(known) >= CACHED_SETS:
                    known.popitem(last=False)
                known[name] = found
            return found

        for batch in batches:
            linked = []
            for a, b, text_a, text_b in zip(
                batch.column("a").to_pylist(), batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")
            ):
                x, y = shingles(a, text_a), shingles(b, text_b)
                if x is None or y is None:
                    continue
                total = len(x) + len(y)
                need = -(-PERCENT * total // (100 + PERCENT))
                if len(np.intersect1d(x, y, assume_unique=True)) >= need:
                    linked.append((a, b))
            a, b = zip(*linked) if linked else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return rows.mapInArrow(run, "a long, b long")


def link(docs: DataFrame, classes: DataFrame, key: str, text: str) -> DataFrame:
    """(node, root): the sets that are linked with others, and their component's root set.

    ``classes`` has one row (set, key, size, first, profile, sketch) per distinct set.
    """
    sketches = classes.select("set", "sketch").dropDuplicates(["set"])
    shared = stored(shared_shingles(classes).join(sized(sketches), "set"), "shared-shingles")
    keys = classes.select(F.col("key"), "set")
    # Profiles are only needed of sets that share a shingle with another one.
    met = shared.select("set").distinct()
    profiles = stored(classes.select("set", "profile").join(met, "set"), "shingle-profiles")
    tested = None
    groups = None
    members = shared.withColumn("root", F.col("set"))
    for round_no, pivots in enumerate((*PIVOTS, None)):
        if groups is not None:
            members = members.join(sized(groups.toDF("set", "merged")), "set", "left")
            members = members.withColumn("root", F.coalesce("merged", "root")).drop("merged")
        if round_no:
            # Nothing is left to find where all sets are in one group, or where all pairs have met a pivot.
            left = members.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
            left = left.where((F.col("low") != F.col("high")) & (F.col("n") > PIVOTS[round_no - 1] + 1))
            members = stored(members.join(left.select("shingle"), "shingle"), "open-shingles")
        drawn = members.withColumn("lot", F.xxhash64(F.lit(round_no), "set"))
        place = F.row_number().over(Window.partitionBy("shingle").orderBy("lot", "set"))
        pivot = drawn.withColumn("drawn", place).where(F.col("drawn") <= (pivots or 1))
        pivot = pivot.select("shingle", F.struct("lot", *MEMBER).alias("p"))
        open_to = drawn.join(pivot, "shingle").where(F.col("root") != F.col("p.root"))
        if pivots is None:
            # Of two groups at a shingle, at least one is not the pivot's: its members meet all others.
            others = members.select("shingle", *[F.col(c).alias(f"o_{c}") for c in MEMBER])
            once = (F.col("o_root") == F.col("p.root")) | (F.col("set") < F.col("o_set"))
            met = open_to.join(others, "shingle").where((F.col("root") != F.col("o_root")) & once)
        else:
            # Two pivots meet once.
            later = open_to.where(F.struct("lot", "set") > F.struct("p.lot", "p.set"))
            met = later.select("*", *[F.col(f"p.{c}").alias(f"o_{c}") for c in MEMBER])
        met = met.where(_may_link())
        pairs = met.select(F.least("set", "o_set").alias("a"), F.greatest("set", "o_set").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = stored(suffix_filter(stored(pairs, "candidate-pairs"), profiles), "filtered-pairs")
        if pairs.isEmpty():
            continue
        needed = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        needed = stored(keys.join(needed, "set"), "candidate-keys")
        texts = stored(
            docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sized(needed), "key").select("set", "text"),
            "candidate-texts",
        )
        found = stored(verify(pairs, texts), "links")
        tested = pairs if tested is None else tested.union(pairs)
        # Groups found before are links to their roots, so only they and the new links are merged.
        groups = components(found if groups is None else found.union(groups))
    return groups if groups is not None else components(shared.select(F.col("set").alias("a"), F.col("set").alias("b")))


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``size`` of its set and ``component``, the smallest linked key."""
    sets = stored(prefixes(docs, key, text), "shingle-prefixes")
    # Of documents that share a key but not a text, one stands for the key.
    first = sets.where("set is not null and key is not null").groupBy("key").agg(F.min("set").alias("set"))
    heads = stored(first.groupBy("set").agg(F.min("key").alias("key")), "shingle-classes")
    classes = sets.join(sized(heads), ["key", "set"])
    groups = link(docs, classes, key, text)
    member = sets.select("key", "size", "set").join(sized(groups), F.col("set") == F.col("node"), "left")
    member = stored(member.select("key", "size", F.coalesce("root", "set").alias("root")), "shingle-groups")
    smallest = member.where("root is not null").groupBy("root").agg(F.min("key").alias("component"))
    joined = member.join(smallest, "root", "left")
    return joined.select("key", "size", F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component"))


def drop_linked(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each component kept, that with the smallest key; all columns stay."""
    found = find(docs, key, text)
    dropped = stored(found.where("key != component").select(F.col("key").alias("_dropped")).distinct(), "dropped-links")
    return docs.join(sized(dropped), docs[key] == F.col("_dropped"), "left_anti")
