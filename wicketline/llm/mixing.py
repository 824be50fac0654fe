"""Mix sources to target weights with exact quotas.

The words of each source's target are drawn in whole passes over the source, then in hashed
blocks of it until the remainder is filled. The blocks are dealt to output shards by a
splitting tree: each node splits its block quotas between two halves of its shards with a
multivariate hypergeometric draw, so every shard gets its exact number of blocks and a random
mixture of sources. A shard then takes the next unused blocks of each source and orders their
documents by hash.

Everything is derived from hashes of document keys and a seed, so reruns agree. No step sorts
or sums a whole source in one task: the running sum goes over at most ``BLOCKS`` blocks per
source, and the block at the edge is refined the same way until few documents are left. From
there to the end of the source, every document that still fits is taken.

Defined results for odd input: a null or empty text has size 0 and adds no words; a null
source is a source of its own, ranked last; repeated rows of one key are taken together; a
table without rows gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketline.llm.storage import sized, stored

WORD = r"[^\x20\x09-\x0D]+"
BITS = 8
BLOCKS = 1 << BITS
ORDER_BITS = 56
# Spark cuts a ranking within each task before the exchange only up to this many rows.
EDGE_DOCS = 1000


def _place(key: str, seed: int) -> Column:
    """A document's place in the permuted order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 64 - ORDER_BITS)


def sizes(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Narrow row per document: key, source, words, and its place in the permuted source."""
    return docs.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _place(key, seed).alias("place"),
    )


def targets(docs: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row per source with its number, size and target in words.

    Weights repeat over the sources in code-point order. A source fills up at ``most`` times
    its size. With sources ordered by the level at which they fill up, the level that the rest
    would share rises while full sources are set aside and falls after that: its peak is right.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", "no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int"))
    per_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    return (
        per_source.withColumn("no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "level",
            (F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(from_here),
        )
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
        .select("no", "source", "source_size", "n_docs", "target")
    )


def edges(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Where each source's last, partial pass ends.

    Adds ``passes`` (whole passes), ``edge`` and ``bits`` (blocks below ``edge``, read from the
    first ``bits`` bits of the place, are taken whole) and ``room`` (words left for the documents
    from the edge on). Each round splits the edge block into ``BLOCKS`` smaller ones.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    found = (
        sources.withColumn("passes", F.floor(F.col("target") / size).cast("int"))
        .withColumn("room", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("edge", F.lit(0).cast("long"))
    )
    largest = sources.agg(F.max("n_docs")).first()[0] or 0
    bits = 0
    while largest >> bits > EDGE_DOCS and bits + BITS <= ORDER_BITS:
        last = F.shiftright("place", ORDER_BITS - bits) if bits else F.lit(0).cast("long")
        bits += BITS
        inside = docs.join(
            found.select(F.col("source").alias("s"), "no", "edge", "room"),
            F.col("source").eqNullSafe(F.col("s")) & (last == F.col("edge")),
        )
        blocks = inside.groupBy("no", "room", F.shiftright("place", ORDER_BITS - bits).alias("block")).agg(
            F.sum("size").alias("size")
        )
        upto = Window.partitionBy("no").orderBy("block")
        cut = (
            blocks.withColumn("upto", F.sum("size").over(upto))
            .groupBy("no")
            .agg(
                F.min(F.when(F.col("upto") > F.col("room"), F.struct("block", F.col("upto") - F.col("size")))).alias("c"),
                F.max("block").alias("last"),
            )
            .select("no", F.coalesce("c.block", F.col("last") + 1).alias("at"), F.coalesce("c.col2", F.lit(0)).alias("used"))
        )
        found = stored(
            found.join(cut, "no", "left")
            .withColumn("edge", F.coalesce("at", F.col("edge") * BLOCKS))
            .withColumn("room", F.col("room") - F.coalesce("used", F.lit(0)))
            .drop("at", "used"),
            "mix-edges",
        )
    return found.withColumn("bits", F.lit(bits))


def fill_edges(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Keys taken from each source's edge on: in permuted order up to its end, each that still fits.

    Each round lists the next ``EDGE_DOCS`` documents of a source that fit into the room left,
    and goes on behind them until a source has no more.
    """
    start = F.expr(f"shiftleft(edge, {ORDER_BITS} - bits)") - 1
    at = stored(found.select("no", F.col("room").cast("double").alias("room"), start.alias("last")), "mix-room")
    sources = found.select(F.col("source").alias("s"), "no").join(at, "no")
    behind = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("s"))).where(F.col("place") > F.col("last"))
    one_key = stored(behind.groupBy("no", "place", "key").agg(F.sum("size").alias("size")).where("size > 0"), "mix-behind-edges")

    def step(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["room"]
        return F.struct(
            F.when(fits, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["taken"], F.array(doc))).otherwise(state["taken"]).alias("taken"),
        )

    picked = None
    while True:
        fitting = one_key.join(F.broadcast(at), "no").where((F.col("place") > F.col("last")) & (F.col("size") <= F.col("room")))
        # Documents at the same place have the same rank, so none is cut off from the others.
        nearest = fitting.withColumn("rank", F.rank().over(Window.partitionBy("no").orderBy("place"))).where(F.col("rank") <= EDGE_DOCS)
        listed = nearest.groupBy("no", "room").agg(F.sort_array(F.collect_list(F.struct("place", "key", "size"))).alias("docs"))
        begin = F.struct(F.col("room"), F.filter("docs", lambda d: F.lit(False)).alias("taken"))
        done = listed.select(
            "no", F.aggregate("docs", begin, step).alias("end"), F.size("docs").alias("n"), F.element_at("docs", -1)["place"].alias("last")
        )
        done = stored(done, "mix-edge-rounds")
        keys = done.select("no", F.explode("end.taken").alias("d")).select(F.col("no").alias("edge_no"), F.col("d.key").alias("edge_key"))
        picked = keys if picked is None else picked.union(keys)
        at = done.where(F.col("n") >= EDGE_DOCS).select("no", "end.room", "last")
        if at.isEmpty():
            return picked


def _edge_block() -> Column:
    """The block of a place at the depth at which the edges were found."""
    return F.expr(f"shiftright(place, {ORDER_BITS} - bits)")


def _part_blocks() -> Column:
    """Blocks that a source's last, partial pass counts as: its share of the source, rounded up."""
    part = F.col("target") / F.greatest(F.col("source_size"), F.lit(1)) - F.col("passes")
    return F.greatest(F.lit(1), F.least(F.lit(BLOCKS), F.ceil(part * BLOCKS))).cast("int")


def deal(found: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per source, the shard of each of its drawn blocks, by the splitting tree.

    A draw walks through a node's quotas source by source and block by block: a block goes to
    the left half with probability (free slots on the left) / (blocks still to place). This is
    an exact draw from the multivariate hypergeometric distribution.
    """
    quota = F.col("passes") * BLOCKS + _part_blocks()
    root = found.agg(F.sort_array(F.collect_list(F.struct("no", quota.cast("int").alias("quota")))).alias("quotas"))
    nodes = root.select(F.lit(0).alias("shard"), "quotas")
    width = shards
    while width > 1:
        level = width
        total = F.aggregate("quotas", F.lit(0), lambda n, q: n + q["quota"])
        start = F.struct(
            F.floor(total / 2).cast("int").alias("slots"), total.alias("blocks"),
            F.array().cast("array<int>").alias("left"),
        )

        def split_source(state: Column, q: Column) -> Column:
            def place(s: Column, i: Column) -> Column:
                draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"), q["no"], i), s["blocks"])
                left = F.when(draw < s["slots"], 1).otherwise(0)
                return F.struct(
                    (s["slots"] - left).alias("slots"), (s["blocks"] - 1).alias("blocks"), (s["left"] + left).alias("left")
                )

            begin = F.struct(state["slots"].alias("slots"), state["blocks"].alias("blocks"), F.lit(0).alias("left"))
            steps = F.filter(F.sequence(F.lit(0), q["quota"]), lambda i: i > 0)
            done = F.aggregate(steps, begin, place)
            # One struct holds the result, so that the walk over the blocks is made once.
            return F.aggregate(
                F.array(done), state,
                lambda s, d: F.struct(
                    d["slots"].alias("slots"), d["blocks"].alias("blocks"),
                    F.concat(s["left"], F.array(d["left"])).alias("left"),
                ),
            )

        nodes = nodes.withColumn("left", F.aggregate("quotas", start, split_source)["left"])
        half = width // 2
        left = F.transform("quotas", lambda q, i: F.struct(q["no"], F.get("left", i).alias("quota")))
        right = F.transform("quotas", lambda q, i: F.struct(q["no"], (q["quota"] - F.get("left", i)).alias("quota")))
        nodes = nodes.select(F.inline(F.array(
            F.struct(F.col("shard").alias("shard"), left.alias("quotas")),
            F.struct((F.col("shard") + half).alias("shard"), right.alias("quotas")),
        )))
        width = half
    runs = nodes.select("shard", F.inline("quotas")).groupBy("no").agg(
        F.sort_array(F.collect_list(F.struct("shard", "quota"))).alias("runs")
    )
    return runs.select("no", F.flatten(F.transform("runs", lambda r: F.array_repeat(r["shard"], r["quota"]))).alias("shard_of"))


def _drawn(
    docs: DataFrame, key: str, text: str, source: str, weights: tuple[int, ...], share: float, most: int, shards: int, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' sizes, and two small tables that say which of them the mix takes."""
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    narrow = stored(sizes(docs, key, text, source, seed), "mix-sizes")
    found = edges(narrow, stored(targets(narrow, weights, share, most), "mix-targets"))
    picked = stored(fill_edges(narrow, found), "mix-edge-documents")
    per_source = stored(found.join(deal(found, shards, seed), "no").withColumnRenamed("source", "s"), "mix-shards")
    return narrow, per_source, picked


def _placed(rows: DataFrame, per_source: DataFrame, picked: DataFrame) -> DataFrame:
    """Add to rows with key, source, place and size > 0 how often they are taken, and to which shards."""
    # A source's list of shards has up to BLOCKS entries for every pass.
    listed = sized(per_source, rows=per_source.agg(F.sum(F.size("shard_of"))).first()[0] or 0)
    placed = rows.join(listed, F.col("source").eqNullSafe(F.col("s")))
    placed = placed.join(
        sized(picked), (F.col("no") == F.col("edge_no")) & F.col("key").eqNullSafe(F.col("edge_key")), "left"
    )
    more = F.col("filled") & ((_edge_block() < F.col("edge")) | F.col("edge_no").isNotNull())
    times = F.col("passes") + F.when(more, 1).otherwise(0)
    block = F.shiftright("place", ORDER_BITS - BITS).cast("int")

    def shard(_: Column, i: Column) -> Column:
        return F.get("shard_of", i * BLOCKS + F.when(i < F.col("passes"), block).otherwise(block % _part_blocks()))

    return placed.withColumn("times", times).withColumn("shards", F.transform(F.array_repeat(F.lit(0), F.col("times")), shard))


def plan(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, shards: int = 64, seed: int = 1,
) -> DataFrame:
    """One row per document: key, source, size, source_size, target, times and shards.

    ``times`` says how often the mix takes the document, and ``shards`` where each copy goes.
    ``shards`` must be a power of two.
    """
    narrow, per_source, picked = _drawn(docs, key, text, source, weights, share, most, shards, seed)
    placed = _placed(narrow.withColumn("filled", F.col("size") > 0), per_source, picked)
    return placed.select("key", "source", "size", "source_size", "target", "times", "shards")


def mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, shards: int = 64, seed: int = 1,
) -> DataFrame:
    """The mixed documents, all columns kept; a document taken twice comes twice.

    Rows are gathered by shard and ordered by hash inside it. Which shards a document goes to
    follows from its own hash and two small tables, so texts move once. Repeated rows of one key
    in the input are repeated in the mix as often as the key is taken.
    """
    _, per_source, picked = _drawn(docs, key, text, source, weights, share, most, shards, seed)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(key).alias("key"), F.col(source).alias("source"),
        _place(key, seed).alias("place"), F.coalesce(F.col(text).rlike(WORD), F.lit(False)).alias("filled"),
    )
    copies = _placed(rows, per_source, picked).select("_row", "key", F.posexplode("shards").alias("_pos", "_shard"))
    mixed = copies.select("_row", "_shard", F.xxhash64(F.lit(seed + 1), "key", "_pos").alias("_order"))
    return mixed.repartition("_shard").sortWithinPartitions("_shard", "_order").select("_row.*")
