"""Documents linked by shared word sequences: an exact join on Jaccard similarity.

A document's set holds its distinct shingles of ``SHINGLE_WORDS`` words; sets link when
their intersection is at least ``SIMILAR`` of their union.  Copies have one set, which is
searched once.

1. Shingles are in the order of their hashes.  Similar sets share many of the first
   ``1.5 * (1 - SIMILAR)`` of theirs (``head``), so only heads are shuffled.  Every
   shingle that several sets hold names a meeting place, after the least of these sets.
2. A set goes to the places that most of its head names.  The few shingles left over are
   less than half of what similar sets must share, so any two of them still meet.
3. At each place a T-occurrence search links sets through inverted lists.  To reach an
   overlap of T, a set must stand in at least T - L lists other than the L longest.  So the
   short lists are merged, and only what they bring up is looked for in the long ones.
   Sets leave the lists once they are linked: a group costs one link per member.
4. A place that would fill a task is cut in blocks.  One set goes to all of them; sets that
   it does not reach, even over others, then visit every block.  Sets that it reaches are
   linked through it.

Results for odd input: null texts and texts without words have an empty set and link with
nothing; texts under ``SHINGLE_WORDS`` words have one shingle, the whole sequence; rows
without an id belong to the group of their set but never name it; repeated rows each get
their own result; further columns are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.llm.components import components
from streetlens.llm.rows import row_key, stored

SHINGLE_WORDS = 5
SIMILAR = 80  # per cent
SHINGLES_IN_BLOCK = 500_000
_ODD = 0x9E3779B97F4A7C15
_REMEMBERED = 1_000_000
_ROWS_AT_ONCE = 500
_FILTER_BITS = 1 << 25


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the distinct shingles, in order: A-Z in lower case, words parted by ASCII white space."""
    words = (text or b"").lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(codes))
    found = np.zeros(len(codes) - width + 1 if width else 0, np.uint64)
    for i in range(width):
        found = (found + codes[i : i + len(found)]) * np.uint64(_ODD)
    found ^= found >> np.uint64(32)
    return np.unique(found * np.uint64(_ODD)).view(np.int64)


def set_name(found: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63)


def fewest_shared(size: int) -> int:
    """The least overlap of a set with any similar one."""
    return -(-SIMILAR * size // 100)


def head_size(size: int) -> int:
    return min(size, -(-3 * (100 - SIMILAR) * size // 200))


def _named_sets(docs: DataFrame) -> DataFrame:
    """``key``, ``id``, the name of the ``set``, its ``size`` and ``head``; copies in one task show the head once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names, sizes, heads = [], [], []
            for text in batch["text"]:
                found = shingles(text.as_py())
                names.append(set_name(found))
                sizes.append(len(found))
                heads.append(found[: 0 if names[-1] in seen else head_size(len(found))])
                if len(seen) < _REMEMBERED:
                    seen.add(names[-1])
            ends = pa.array(np.cumsum([0, *map(len, heads)]), pa.int32())
            head = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0, np.int64), *heads])))
            yield pa.record_batch([batch["key"], batch["id"], pa.array(names, pa.int64()), pa.array(sizes, pa.int64()), head], ["key", "id", "set", "size", "head"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.mapInArrow(run, f"key {kinds['key']}, id {kinds['id']}, set long, size long, head array<long>")


def _places(sets: DataFrame) -> DataFrame:
    """Where sets meet: ``set``, ``size`` and ``place``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader, leads = (None, None), 0, False  # the last row, the least set of its shingle, and whether the row is that set's
        for batch in batches:
            held, owner = batch["shingle"].to_numpy(), batch["set"].to_numpy()
            fresh = np.concatenate([[(held[0], owner[0]) != last], (held[1:] != held[:-1]) | (owner[1:] != owner[:-1])]) if len(held) else []
            if not np.any(fresh):
                continue
            held, owner = held[fresh], owner[fresh]
            new = np.concatenate([[held[0] != last[0]], held[1:] != held[:-1]])
            leaders = np.concatenate([[leader], owner[new]])[np.cumsum(new)]
            # The least set is told with the one that follows it.
            second = ~new & np.concatenate([[leads], new[:-1]])
            yield pa.record_batch([pa.array(np.concatenate([owner[~new], leaders[second]])), pa.array(np.concatenate([leaders[~new], leaders[second]]))], ["set", "place"])
            last, leader, leads = (held[-1], owner[-1]), leaders[-1], new[-1]

    distinct = sets.groupBy("set").agg(F.any_value("size").alias("size"))
    held = sets.select("set", F.explode("head").alias("shingle")).repartition("shingle").sortWithinPartitions("shingle", "set")
    shared = held.mapInArrow(name, "set long, place long").groupBy("set", "place").agg(F.count("*").alias("n")).join(distinct, "set")
    # What similar sets share of their heads, for the smaller set; less than half of it may be left out.
    size = F.col("size")
    must_share = F.least(size, F.ceil(size * 3 * (100 - SIMILAR) / 200)) - F.floor(size * (100 - SIMILAR) / 100)
    spare = F.floor((must_share - 2) * SIMILAR / (100 + SIMILAR))
    smallest_partner = F.floor(size * SIMILAR * (100 - SIMILAR) / 20000)
    own = Window.partitionBy("set")
    counted = shared.withColumns({"all": F.sum("n").over(own), "up_to": F.sum("n").over(own.orderBy("n", "place"))})
    return counted.where((F.col("all") >= smallest_partner) & (F.col("up_to") > F.greatest(spare, F.lit(0)))).select("set", "size", "place")


class Lists:
    """Inverted lists over sets: which of them hold each shingle."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.sets, self.members, self.gone = sets, members, 0
        sizes = np.array([len(sets[m]) for m in members], np.int64)
        held = np.concatenate([np.empty(0, np.int64), *(sets[m] for m in members)])
        order = np.argsort(held, kind="stable")
        self.owners = np.repeat(members, sizes)[order]
        self.shingles, starts = np.unique(held[order], return_index=True)
        self.edges = np.append(starts, len(held))

    def similar(self, query: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """The members still ``alive`` that are similar to the query."""
        at = np.searchsorted(self.shingles, query)
        inside = at < len(self.shingles)
        at = at[inside][self.shingles[at[inside]] == query[inside]]
        least = fewest_shared(len(query))
        if len(at) < least:
            return np.empty(0, np.int64)
        lengths = self.edges[at + 1] - self.edges[at]
        at = at[np.argsort(lengths, kind="stable")]
        n_long = min(least - 1, len(at) - 1)
        short = np.concatenate([self.owners[self.edges[a] : self.edges[a + 1]] for a in at[: len(at) - n_long]])
        found, counts = np.unique(short[alive[short]], return_counts=True)
        keep = counts >= least - n_long
        found, counts = found[keep], counts[keep]
        for left, a in zip(range(n_long, 0, -1), at[len(at) - n_long :]):
            keep = counts + left >= least
            found, counts = found[keep], counts[keep]
            if not len(found):
                break
            row = self.owners[self.edges[a] : self.edges[a + 1]]
            counts += row.take(np.searchsorted(row, found), mode="clip") == found
        sizes = np.array([len(self.sets[f]) for f in found], np.int64)
        return found[100 * counts >= SIMILAR * (sizes + len(query) - counts)]


def spanning_links(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join each group of similar sets, by number: a member, and those first reached from it."""
    alive = np.ones(len(sets), bool)
    lists = Lists(sets, np.arange(len(sets)))
    for start in range(len(sets)):
        front = [start] if alive[start] else []
        alive[start] = False
        while front:
            member = front.pop()
            found = lists.similar(sets[member], alive)
            if len(found):
                yield member, found
                alive[found] = False
                front.extend(found.tolist())
                lists.gone += len(found)
                if 2 * lists.gone > len(lists.members):
                    lists = Lists(sets, np.flatnonzero(alive))


def _may_visit(docs: DataFrame, visits: DataFrame) -> DataFrame:
    """Documents without most of those whose key has no visit, so that a join needn't shuffle their texts.

    A bit for each hashed key goes to every task: 4 MB, however many keys there are.
    """
    # Bits are counted from 1.
    bit = F.pmod(F.xxhash64("key"), F.lit(_FILTER_BITS)) + 1
    bits = visits.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    octet = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = docs.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "_bucket")
    return marked.where(F.getbit(octet, (place % 8).cast("int")) == 1).select(docs.columns)


def _search(docs: DataFrame, visits: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between sets that meet, and rows without ``b`` for sets that a block's first one doesn't reach.

    ``visits`` has for every ``key`` the ``set`` and its ``stops``: place, block, and whether the set goes to all blocks.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                found = pa.array([shingles(t.as_py()) for t in part["text"]], pa.list_(pa.int64()))
                stops = part["stops"].flatten()
                row = pa.array(np.repeat(np.arange(part.num_rows), pc.list_value_length(part["stops"]).to_numpy()))
                yield pa.record_batch([*stops.flatten(), part["set"].take(row), found.take(row)], ["place", "block", "first", "set", "shingles"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            places = list(zip(batch["place"].to_pylist(), batch["block"].to_pylist()))
            cuts = [i for i in range(1, len(places)) if places[i] != places[i - 1]]
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                if a < b:
                    if held and places[a] != last:
                        yield links(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = places[a]
        if held:
            yield links(held)

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        met = pa.Table.from_batches(parts)
        # The set that goes to all blocks comes first; copies from other tasks are dropped.
        names, at = np.unique(met["set"].to_numpy(), return_index=True)
        at.sort()
        names = met["set"].to_numpy()[at]
        sets = [met["shingles"][int(i)].values.to_numpy() for i in at]
        found = list(spanning_links(sets))
        a = np.concatenate([np.empty(0, np.int64), *(np.full(len(b), m) for m, b in found)])
        b = np.concatenate([np.empty(0, np.int64), *(b for _, b in found)])
        alone = np.empty(0, np.int64)
        if met["first"][0].as_py():
            reached = np.zeros(len(sets), bool)
            reached[0] = True
            for member, others in found:  # in the order of the search, so a member is reached before those that follow from it
                reached[others] = reached[member]
            alone = np.flatnonzero(~reached)
        ends = pa.concat_arrays([pa.array(names[b]), pa.nulls(len(alone), pa.int64())])
        place = pa.array([met["place"][0].as_py()] * len(ends), pa.int64())
        return pa.record_batch([place, pa.array(np.concatenate([names[a], names[alone]])), ends], ["place", "a", "b"])

    visits = stored(visits, "stops", free_shuffles=True)  # read by the filter and by the join
    sent = _may_visit(docs, visits).join(visits, "key").select("set", "text", "stops").mapInArrow(send, "place long, block long, first boolean, set long, shingles array<long>")
    order = ("place", "block", F.desc("first"), "set")
    return sent.repartition("place", "block").sortWithinPartitions(*order).mapInArrow(search, "place long, a long, b long")


def similar_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all similar sets."""
    visits = stored(_places(sets), "meeting_places", free_shuffles=True)
    met = visits.groupBy("place").agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("set").alias("first_set")).where("n > 1")
    blocks = F.ceil(F.col("total") / SHINGLES_IN_BLOCK)
    visits = stored(visits.join(met.select("place", "first_set", blocks.alias("blocks")), "place"), "visits")
    keys = stored(sets.groupBy("set").agg(F.min("key").alias("key")), "set_keys")

    def stops(rows: DataFrame, everywhere) -> DataFrame:
        own = F.pmod(F.xxhash64("set"), F.col("blocks"))
        block = F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own)))
        stop = F.struct("place", "block", F.col("first").alias("first"))
        dealt = rows.withColumn("first", everywhere & (F.col("blocks") > 1)).select("set", "place", "first", block.alias("block"))
        return dealt.groupBy("set").agg(F.collect_list(stop).alias("stops")).join(keys, "set")

    found = stored(_search(docs, stops(visits, F.col("set") == F.col("first_set"))), "set_links", free_shuffles=True)
    left = found.where("b is null").select("place", F.col("a").alias("set")).distinct().withColumn("left", F.lit(True))
    links = found.where("b is not null").select("a", "b")
    if left.isEmpty():
        return links
    again = visits.join(left.select("place").distinct(), "place", "left_semi").join(left, ["place", "set"], "left")
    return links.union(_search(docs, stops(again, F.coalesce("left", F.lit(False)))).where("b is not null").select("a", "b"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id, ``n_shingles`` and ``group`` of every row; a group is named by its smallest id."""
    docs = docs.select(row_key(doc_id, text).alias("key"), F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    sets = stored(_named_sets(docs), "shingle_sets")
    least = stored(sets.where("size > 0").groupBy("set").agg(F.min("id").alias("least")), "distinct_sets")
    roots = stored(components(similar_links(docs, sets.where("size > 0"))).withColumnRenamed("node", "set"), "set_groups")
    names = roots.join(least, "set").groupBy("root").agg(F.min("least").alias("group"))
    named = least.join(roots.join(names, "root"), "set", "left").select("set", F.coalesce("group", "least").alias("group"))
    return sets.join(named, "set", "left").select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("group", "id").alias("group"))
