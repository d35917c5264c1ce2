"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the document's word shingles
have it set in their hash.  Documents are linked where their fingerprints differ in
a few bits at most, and a group holds all that links reach.

Links are searched in shards.  A vantage-point tree, fitted to a bounded sample,
parts fingerprints by their distance to its points; by the triangle inequality only
those near a boundary go to both sides.  Leaves are split further by blocks of
bits: of ``distance + k`` blocks, fingerprints within ``distance`` bits agree in ``k``, so
a shard is a leaf, a choice of ``k`` blocks and their value.  The more fingerprints there are,
the more blocks make up a value, so that shards don't grow with the corpus.  Distances of unrelated fingerprints all
lie close to 32, so the tree alone would copy most fingerprints to both sides at every
level; the blocks are what keeps shards small as the corpus grows.

Within a shard every group is walked from one member, which gives one link per
further member and not all pairs.  Copies share a fingerprint and are searched once.

Results for odd input: documents without words have fingerprint zero and are linked
like any other; rows without an id belong to the group of their fingerprint but never
name it; repeated rows each get their own result; further columns are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.llm.components import components
from streetlens.llm.rows import stored

SHINGLE_WORDS = 4
DISTANCE = 4
TREE_LEVELS = 3
TREE_SAMPLE = 4096
SHARD_PRINTS = 1000  # expected in a shard at most
SEED = 42
_CHUNK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: A-Z in lower case, words parted by ASCII white space, shingles counted as often as they occur."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        octets = hashes[at : at + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``print``, the fingerprint as a signed 64-bit number, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [doc_id, "print"])

    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, print long")


class Node(NamedTuple):
    """A vantage point: fingerprints up to ``radius`` bits away lie inside.  A None branch is a leaf."""

    point: np.uint64
    radius: int
    inside: Node | None
    outside: Node | None


def fit_tree(sample: np.ndarray, levels: int = TREE_LEVELS) -> Node | None:
    """A vantage-point tree that halves the sample at each level."""
    if levels == 0 or len(sample) < 2:
        return None
    # Of a few points, the one whose distances vary most copies the fewest fingerprints.
    tried = [(np.bitwise_count(sample ^ p), p) for p in sample[:: max(1, len(sample) // 16)]]
    distances, point = max(tried, key=lambda x: x[0].std())
    radius = int(np.median(distances))
    inside = distances <= radius
    return Node(point, radius, fit_tree(sample[inside], levels - 1), fit_tree(sample[~inside], levels - 1))


def leaves(tree: Node | None, prints: np.ndarray, distance: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Every leaf with the fingerprints to search there: any two within ``distance`` bits share a leaf."""
    if not len(prints):
        return
    if tree is None:
        yield name, prints
        return
    away = np.bitwise_count(prints ^ tree.point).astype(np.int64)
    yield from leaves(tree.inside, prints[away <= tree.radius + distance], distance, 2 * name)
    yield from leaves(tree.outside, prints[away > tree.radius], distance, 2 * name + 1)


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Links that join each group of distinct fingerprints: a member, and those first reached from it."""
    while len(prints) > 1:
        front, prints = [prints[0]], prints[1:]
        while front and len(prints):
            near = np.bitwise_count(prints ^ (member := front.pop())) <= distance
            if near.any():
                found = prints[near]
                yield member, found
                front.extend(found)
                prints = prints[~near]


def shard_masks(count: int, distance: int, shard_prints: float = SHARD_PRINTS) -> list[np.uint64]:
    """Choices of bits such that fingerprints within ``distance`` bits agree in all bits of one of them.

    As few as leave ``shard_prints`` of ``count`` evenly spread fingerprints under one value.
    """
    chosen = 1
    while count > shard_prints * 2 ** (64 * chosen // (distance + chosen)) and distance + chosen < 64:
        chosen += 1
    cuts = np.linspace(0, 64, distance + chosen + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [np.uint64(sum(some)) for some in combinations(blocks, chosen)]


def near_links(prints: DataFrame, distance: int = DISTANCE, levels: int = TREE_LEVELS, shard_prints: float = SHARD_PRINTS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints (column ``print``) within ``distance`` bits of each other."""
    sample = prints.select("print").orderBy(F.xxhash64("print"), "print").limit(TREE_SAMPLE).collect()
    tree = fit_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), levels)
    masks = shard_masks(prints.count(), distance, shard_prints)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, found in leaves(tree, batch.column(0).to_numpy().view(np.uint64), distance):
                for n, mask in enumerate(masks):
                    rows = [np.full(len(found), leaf * len(masks) + n), (found & mask).view(np.int64), found.view(np.int64)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["part", "value", "print"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # of the last shard so far, which may go on in the next batch
        for batch in batches:
            rows = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            cut = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            *whole, held = np.split(rows, cut, axis=1)
            yield from links(whole)
        yield from links([held])

    def links(shards: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = [(np.full(len(b), a), b) for s in shards if s.shape[1] > 1 for a, b in spanning_links(s[2].view(np.uint64), distance)]
        if found:
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    dealt = prints.select("print").distinct().mapInArrow(deal, "part long, value long, print long")
    return dealt.repartition("part", "value").sortWithinPartitions("part", "value").mapInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The id, ``print`` and ``group`` of every row; a group is named by its smallest id."""
    rows = stored(fingerprints(docs, shingle_words, doc_id, text), "fingerprints")
    least = stored(rows.groupBy("print").agg(F.min(doc_id).alias("least")), "distinct_fingerprints")
    roots = stored(components(near_links(least, distance)).withColumnRenamed("node", "print"), "fingerprint_groups")
    linked = roots.join(least, "print")
    names = stored(linked.groupBy("root").agg(F.min("least").alias("group")), "group_names")
    named = stored(least.join(roots.join(names, "root"), "print", "left").select("print", F.coalesce("group", "least").alias("group")), "named_fingerprints")
    return rows.join(named, "print").select(doc_id, "print", "group")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document that names each group; rows without an id stay."""
    found = near_duplicates(docs, shingle_words, distance, doc_id, text)
    return docs.join(found.where(F.col(doc_id) != F.col("group")).select(doc_id).distinct(), doc_id, "left_anti").select(docs.columns)
