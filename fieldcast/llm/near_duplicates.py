"""Near-duplicate documents by weighted MinHash signatures, banding and exact checks.

A document is the multiset of its five-word runs. Its signature follows BagMinHash: each run emits the points
of a Poisson process over its weight, a point falls on one of the signature's places, and each place keeps
its earliest point. The weight axis is cut into shells [0,1), [1,2), [2,4), [4,8) and so on, each with a
process of its own; a weight that ends within a shell takes the points below it. So equal runs of two
documents share exactly the points that both weights cover, and the share of equal places is an unbiased
estimate of the weighted Jaccard similarity. Points come in order of time, so a run is left as soon as its
next point is later than all that the document still waits for.

Documents whose signatures agree on a band meet in a bucket. There each is compared with two hubs first: the
one that meets most others over all bands, as an original does among its copies, and the one with the
smallest number. Pairs are checked on their whole texts, and the pairs that hold are joined to classes.
Where a bucket still holds several classes, the members outside its largest class are compared with all
others in it, in blocks of texts. So every two documents that meet are compared, or in one class already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.llm import tables
from fieldcast.llm.components import connected_components
from fieldcast.llm.words import U64, find_words, mix, shingles, slices, text_bytes

SIMILARITY = 0.8
BANDS, ROWS = 20, 5
MEMBERS_A_TASK_GROUP = 256
BLOCK_BYTES = 1_000_000


def bag_minhash(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n_docs: int, places: int) -> np.ndarray:
    """Signatures (``n_docs`` x ``places``, unsigned 64-bit) of multisets: items of each document with whole weights from 1.

    Documents without items keep equal signatures that mean nothing. Times are rounded before they
    are compared, so that machines which compute logarithms differently agree.
    """
    shells = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    shell = np.arange(shells.sum()) - np.repeat(np.cumsum(shells) - shells, shells)
    doc, weight = np.repeat(doc, shells), np.repeat(weight, shells)
    key = mix(np.repeat(item, shells) + shell.astype(U64) * U64(0xD6E8FEB86659FD93))
    low = np.where(shell == 0, 0.0, 2.0 ** (shell - 1))
    width = np.maximum(low, 1.0)
    earliest = np.full(n_docs * places, np.inf)
    time = np.zeros(len(doc))
    step = 0
    while len(doc):
        step += 1
        first = mix(key + U64((step * 0x9E3779B97F4A7C15) & (2**64 - 1)))
        second = mix(first ^ U64(0xA0761D6478BD642F))
        time = time - np.log1p(-(first >> U64(11)).astype(np.float64) * 2.0**-53) / width
        place = ((second >> U64(32)) % U64(places)).astype(np.int64)
        inside = low + (second & U64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * width < weight
        np.minimum.at(earliest, (doc * places + place)[inside], time[inside])
        active = np.flatnonzero(np.bincount(doc, minlength=n_docs))
        latest = np.full(n_docs, -1.0)
        latest[active] = earliest.reshape(n_docs, places)[active].max(axis=1)
        on = time < latest[doc]
        doc, weight, key, low, width, time = (x[on] for x in (doc, weight, key, low, width, time))
    return ((earliest.view(U64) + U64(1 << 15)) >> U64(16)).reshape(n_docs, places)


def text_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, starts = text_bytes(texts)
    return shingles(find_words(data, starts), len(texts))


def signature_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        n = batch.num_rows
        doc, item, weight = text_shingles(batch.column("text"))
        signature = bag_minhash(doc, item, weight, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), (n, BANDS))
        for r in range(ROWS):
            bands = mix(bands * U64(0x9E3779B97F4A7C15) + signature[:, :, r])
        some = np.bincount(doc, minlength=n) > 0
        offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[some].ravel().view(np.int64)))
        own = [batch.column(c) for c in ("doc_id", "digest", "length")]
        yield pa.RecordBatch.from_arrays([*own, lists], ["doc_id", "digest", "length", "bands"])


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets: distinct sorted items and how often each stands there."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / max(a[1].sum() + b[1].sum() - shared, 1)


def checked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps members as similar to their hub as asked. Each hub's own text comes before its members."""
    key, hub_items = None, None
    for batch in slices(batches):
        doc, item, weight = text_shingles(batch.column("text"))
        ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
        hubs, parts, nodes = (batch.column(c).to_pylist() for c in ("hub", "part", "node"))
        kept = []
        for i, (hub, part, node) in enumerate(zip(hubs, parts, nodes)):
            items = item[ends[i] : ends[i + 1]], weight[ends[i] : ends[i + 1]]
            if node == hub:
                key, hub_items = (hub, part), items
            elif key == (hub, part) and overlap(hub_items, items) >= SIMILARITY:
                kept.append((hub, node))
        yield pa.RecordBatch.from_arrays([pa.array([k[c] for k in kept], pa.int64()) for c in (0, 1)], ["a", "b"])


class Block:
    """Multisets that others are compared with all at once, by lists of who holds an item and how often."""

    def __init__(self, components: list[int], bags: list[tuple[np.ndarray, np.ndarray]]):
        items, weights = (np.concatenate([bag[c] for bag in bags]) for c in (0, 1))
        holders = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
        order = np.argsort(items, kind="stable")
        self.holders, self.weights = holders[order], weights[order]
        self.items, self.first, self.held = np.unique(items[order], return_index=True, return_counts=True)
        self.components = np.array(components)
        self.totals = np.array([bag[1].sum() for bag in bags])

    def similar(self, items: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The components of those as similar to a multiset as asked."""
        _, at, own = np.intersect1d(self.items, items, assume_unique=True, return_indices=True)
        held = self.held[at]
        entries = np.repeat(self.first[at] - np.cumsum(held) + held, held) + np.arange(held.sum())
        least = np.minimum(self.weights[entries], np.repeat(weights[own], held))
        shared = np.bincount(self.holders[entries], least, minlength=len(self.totals))
        return np.unique(self.components[shared / np.maximum(self.totals + weights.sum() - shared, 1) >= SIMILARITY])


def linked_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of components that a link joins. In each part of a block the block's own texts come before the others."""
    key, block, components, bags, links = None, None, [], [], set()
    for batch in slices(batches):
        doc, item, weight = text_shingles(batch.column("text"))
        ends = np.searchsorted(doc, np.arange(batch.num_rows + 1))
        rows = zip(*(batch.column(c).to_pylist() for c in ("home", "block", "part", "other", "component")))
        found = []
        for i, (*place, other, component) in enumerate(rows):
            if place != key:
                key, block, components, bags, links = place, None, [], [], set()
            bag = item[ends[i] : ends[i + 1]], weight[ends[i] : ends[i + 1]]
            if not other:
                components.append(component)
                bags.append(bag)
                continue
            block = block or Block(components, bags)
            new = {(c, component) for c in block.similar(*bag).tolist() if c != component} - links
            links |= new
            found += new
        yield pa.RecordBatch.from_arrays([pa.array([k[c] for k in found], pa.int64()) for c in (0, 1)], ["a", "b"])


def shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who meets in buckets (``bucket``, ``node``, ``n`` members), and each bucket's hubs ``top`` and ``least``.

    ``nodes`` has ``node`` and ``bands``. Buckets are summed up before rows move, and joined back, which
    Spark can split for busy buckets.
    """
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = tables.stored(members.join(shared, "bucket"), "bucket_members")
    central = members.groupBy("node").agg(F.sum("n").alias("met"))
    ranked = members.join(central, "node").select("bucket", "node", F.struct("met", (-F.col("node")).alias("k")).alias("rank"))
    hubs = ranked.groupBy("bucket").agg(F.max("rank").alias("rank"), F.min("node").alias("least"))
    return members, tables.stored(hubs.select("bucket", "rank", (-F.col("rank.k")).alias("top"), "least"), "bucket_hubs")


def hub_pairs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """``hub`` and ``node`` of every comparison with a hub."""
    each = hubs.select("bucket", F.explode(F.array_distinct(F.array("top", "least"))).alias("hub"))
    pairs = members.select("bucket", "node").join(each, "bucket").where("node != hub")
    return tables.stored(pairs.select("hub", "node").distinct(), "candidate_pairs")


def block_members(members: DataFrame, hubs: DataFrame, classes: DataFrame) -> DataFrame:
    """Comparisons that are left where a bucket holds several classes: ``home``, ``block``, ``part``, ``other``, ``node``, ``component``.

    ``classes`` has ``node``, ``component`` and ``length``. Members outside a bucket's largest class form blocks of
    about a megabyte of text with those that share their most central hub; ``other`` rows are what a block is
    compared with, dealt over parts that each get the whole block.
    """
    met = members.where("n > 2").join(hubs, "bucket").where("node != top and node != least").join(classes, "node")
    sizes = met.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("classes"))
    mixed = mixed.where("classes > 1").select("bucket", F.col("main.component").alias("main"))
    met = tables.stored(met.join(mixed, "bucket"), "mixed_buckets")

    outside = met.where("component != main")
    own = outside.groupBy("node", "component", "length").agg((-F.max("rank")["k"]).alias("home"))
    blocks = own.groupBy("home").agg(F.ceil(F.sum("length") / BLOCK_BYTES).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).alias("block")
    own = tables.stored(own.join(blocks, "home").select("home", block, "node", "component"), "block_texts")
    reach = outside.select("bucket", "node").join(own.select("node", "home", "block"), "node").select("bucket", "home", "block").distinct()
    others = met.select("bucket", "node", "component").join(reach, "bucket").select("home", "block", "node", "component").distinct()
    others = tables.stored(others, "block_others")

    parts = others.groupBy("home", "block").agg(F.ceil(F.count("*") / MEMBERS_A_TASK_GROUP).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).alias("part")
    columns = ["home", "block", "part", "other", "node", "component"]
    everywhere = own.join(parts, ["home", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = others.join(parts, ["home", "block"]).withColumn("part", part)
    return everywhere.withColumn("other", F.lit(False)).select(columns).union(dealt.withColumn("other", F.lit(True)).select(columns))


def text_digest() -> Column:
    """128 bits that stand for the text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (the smallest id in its class), ``first``, and the text's ``digest``.

    ``docs`` has ``doc_id`` and ``text``. Documents are in one class if a chain of documents links them, each
    0.8 or more similar to the next. Equal texts are one class; a null text counts as empty. Other texts
    without words stay alone. One row comes back for each row; of rows that repeat an id and its text, all
    are ``first`` or none. A null id is larger than any other, so ``class_id`` is null only if no id of the class is known.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text_digest().alias("digest"), F.octet_length(text).cast("long").alias("length"), text.alias("text"))
    signed = tables.stored(texts.mapInArrow(signature_bands, "doc_id long, digest binary, length long, bands array<long>"), "signatures")
    groups = signed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("length").alias("length"), F.first("bands").alias("bands"))
    nodes = tables.stored(groups.withColumn("node", F.monotonically_increasing_id()), "distinct_texts")

    def with_texts(needed: DataFrame) -> DataFrame:
        involved = nodes.join(needed.select("node").distinct(), "node").select("node", F.col("digest").alias("own"), F.col("doc_id").alias("id"))
        found = texts.join(involved, (F.col("digest") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("id")))
        return needed.join(tables.stored(found.select("node", "text"), "compared_texts"), "node")

    members, hubs = shared_buckets(nodes.select("node", "bands"))
    pairs = hub_pairs(members, hubs)
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS_A_TASK_GROUP).cast("int").alias("parts"))
    spread = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
    heads = sizes.select("hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("hub").alias("node"))
    needed = pairs.join(sizes, "hub").select("hub", spread, "node").union(heads)
    compared = with_texts(needed).repartition("hub", "part").sortWithinPartitions("hub", "part", F.col("node") != F.col("hub"))
    links = tables.stored(compared.select("hub", "part", "node", "text").mapInArrow(checked_pairs, "a long, b long"), "similar_pairs")
    near = nodes.join(connected_components(links), "node", "left")
    classes = tables.stored(near.select("node", F.coalesce("component", "node").alias("component"), "length"), "first_classes")

    place = ["home", "block", "part", "other"]
    compared = with_texts(block_members(members, hubs, classes)).repartition(*place[:3]).sortWithinPartitions(*place)
    links = tables.stored(compared.select(*place, "component", "text").mapInArrow(linked_components, "a long, b long"), "similar_classes")
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    joined = nodes.join(classes.select("node", "component"), "node").join(merged, "component", "left")
    joined = joined.select("digest", "doc_id", F.coalesce("whole", "component").alias("component"))
    top = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")).alias("top")
    named = joined.select("digest", "component").join(joined.groupBy("component").agg(top), "component").select("digest", "top")
    own = F.col("doc_id").eqNullSafe(F.col("top.doc_id")) & (F.col("digest") == F.col("top.digest"))
    return signed.select("doc_id", "digest").join(named, "digest").select(
        "doc_id", F.col("top.doc_id").alias("class_id"), own.alias("first"), "digest"
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every near-duplicate class, the one with the smallest id. All columns stay."""
    own, id_of_own, digest = tables.unused(docs, "own", "id_of_own", "digest")
    first = near_duplicate_classes(docs).where("first").select(F.col("digest").alias(own), F.col("doc_id").alias(id_of_own)).distinct()
    marked = docs.withColumn(digest, text_digest())
    kept = marked.join(first, (F.col(digest) == F.col(own)) & F.col("doc_id").eqNullSafe(F.col(id_of_own)), "left_semi")
    return kept.dropDuplicates([digest]).drop(digest)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(tables.documents(spark, folder)).drop("digest")
