"""Removal of byte passages that occur in an earlier document.

Every string of ``length`` bytes that also starts in a document with a smaller id is
removed; overlaps count, and strings are judged on the input.  The work runs in steps
that shrink the text to be sorted:

1. Each window of ``length`` bytes is named by its anchor, the least hash of the short
   strings in it.  Equal windows have equal anchors, so only windows whose anchor occurs
   in two documents can repeat.
2. Neighbouring windows with the same anchor form a piece of text.  Equal pieces are
   merged to the one with the least id, and pieces meet by anchor.
   The only piece of an anchor shares no window with any other, so its first document
   keeps all of it.
3. Blocks of the other pieces are sorted by suffix and turned into a Burrows-Wheeler transform.
   Breadth-first backward extension of its intervals gives the places where common
   prefixes of 0, 1, 2, ... bytes end, and stops at ``length``: what is still joined
   then is one repeated string.
4. The document with the least id keeps such a string; all others lose it.  So only what
   first documents keep is sent back.

An anchor with very many different pieces, such as a frequent phrase, would fill a
task: its windows are merged one by one first, and meet by their own hash.

Results for odd input: null and empty texts have nothing to remove; rows without an id
count as later than all others, and rows with equal ids never remove each other's text;
further columns are kept, except that the columns added here replace columns of the same
name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetlens.llm.rows import stored

LENGTH = 50
ANCHOR_BYTES = 20
PIECES_IN_TASK = 10_000  # of one anchor; beyond it, windows are spread by their own hash
BLOCK_BYTES = 1 << 20  # below 2 MB, sorting needs a round less
LAST = (1 << 63) - 1  # stands for a missing id
_LONGEST_RUN = 4096
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(50).integers(0, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2**64."""
    power = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
    return power(_FACTOR), power(pow(_FACTOR, -1, 1 << 64))


class Hashes:
    """64-bit hashes of any substrings of a text."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(1 << max(16, len(data).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the substring of this size at every place."""
        x = self._sums[size:] - self._sums[:-size]
        x *= self._inverse[: len(x)]
        return self._mixed(x)

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        x ^= x >> np.uint64(32)
        return x.view(np.int64)


def _pieces(data: np.ndarray, hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchors, first windows, and ends."""
    short = min(ANCHOR_BYTES, length)
    least, width, wanted = hashes.windows(short), 1, length - short + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    if (ends - starts).max() > _LONGEST_RUN:
        starts = np.concatenate([np.arange(s, e, _LONGEST_RUN) for s, e in zip(starts, ends)])
        ends = np.append(starts[1:], len(least))
    return least[starts], starts, ends


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for text in column.cast(pa.large_binary()):
        yield np.frombuffer(text.as_py() or b"", np.uint8)


def repeated_groups(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a text in order, and where among them a new prefix of ``length`` symbols begins."""
    n = len(text)
    # Each round puts the ranks of as many stretches side by side as fit 63 bits, until the order covers
    # ``length``; what follows can't matter.
    padded = np.concatenate([text, np.zeros(6, text.dtype)]).astype(np.int64)
    key, known = np.zeros(n, np.int64), 7
    for i in range(known):
        key = (key << 9) + padded[i:i + n]
    bits = (n + 1).bit_length()
    stretches = min(3, 63 // bits)
    sure = 0  # symbols that all stretches but the last cover
    while True:
        suffixes = np.argsort(key)
        ordered = key[suffixes]
        if known >= length:
            break
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = rank
        for i in range(1, stretches):
            ahead = np.zeros(n, np.int64)
            ahead[: max(0, n - i * known)] = rank[i * known:]
            key = (key << bits) + ahead
        sure = (stretches - 1) * known
        known *= stretches

    transform = text[suffixes - 1]
    extended = np.argsort(transform, kind="stable")  # the suffix that gives the i-th one when its preceding symbol is put before it
    symbols = transform[extended]
    begins = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    depth = 1
    if 1 < sure <= length:
        # All stretches of the key but the last tell where shorter prefixes begin.
        shorter = ordered >> bits
        begins[1:] = shorter[1:] != shorter[:-1]
        depth = sure
    joined = np.flatnonzero(~begins)
    for _ in range(length - depth):
        interval = np.cumsum(begins, dtype=np.int32)
        parted = interval[extended[joined]] != interval[extended[joined - 1]]
        if not parted.any():
            break
        begins[joined[parted]] = True
        joined = joined[~parted]
    return suffixes, begins


def _kept(pieces: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What first documents keep: id, hash of the piece, and its run of windows as start * 2**32 + end."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    text = data.astype(np.int16) + 1
    text[ends] = 0  # parts the pieces
    suffixes, begins = repeated_groups(text, length)

    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    whole = np.arange(len(data)) + length <= ends[piece]
    owner = np.where(whole, ids[piece], LAST)
    least = np.minimum.reduceat(owner[suffixes], np.flatnonzero(begins))
    keeps = np.empty(len(data), bool)
    keeps[suffixes] = owner[suffixes] == least[np.cumsum(begins) - 1]
    keeps &= whole

    # A piece ends in places without a whole window, so runs never pass into the next one.
    edges = np.flatnonzero(np.diff(np.concatenate([[0], keeps.view(np.int8), [0]])))
    first, last = edges[::2], edges[1::2]
    of = piece[first]
    return ids[of], Hashes(data)(starts[of], ends[of]), ((first - starts[of]) << 32) + last - starts[of]


def _kept_whole(pieces: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_kept``, for pieces that share no window with others."""
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    starts = np.concatenate([[0], ends[:-1]])
    return ids, Hashes(np.frombuffer(b"".join(pieces), np.uint8))(starts, ends), ends - starts - length + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor in blocks that never part an anchor."""
    held, size = [], 0
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if cut and size + batch.nbytes >= BLOCK_BYTES:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def _first_pieces(marked: DataFrame, text: str, length: int) -> DataFrame:
    """Different pieces with a shared ``anchor``, each with the least ``id`` that has it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, data, shared in zip(batch["_id"].to_pylist(), _texts(batch["text"]), batch["_anchors"]):
                anchors, starts, ends = _pieces(data, Hashes(data), length)
                hit = np.isin(anchors, shared.values.to_numpy())
                raw = data.tobytes()
                found = list({(a, raw[s:e]) for a, s, e in zip(anchors[hit].tolist(), starts[hit].tolist(), (ends[hit] + length - 1).tolist())})
                if found:
                    keys, pieces = zip(*found)
                    yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(pieces, pa.binary()), pa.array([doc] * len(keys), pa.int64())], ["anchor", "piece", "id"])

    rows = marked.where("_anchors is not null").select("_id", F.col(text).alias("text"), "_anchors")
    pieces = rows.mapInArrow(cut, "anchor long, piece binary, id long").groupBy("anchor", "piece").agg(F.min("id").alias("id"))
    pieces = stored(pieces, "pieces", free_shuffles=True)
    # Stored, so that Spark knows its size: it is mostly empty, and the joins then need no shuffle.
    crowded = stored(pieces.groupBy("anchor").count().where(F.col("count") > PIECES_IN_TASK).select("anchor"), "crowded_anchors")
    window = F.explode(F.transform(F.sequence(F.lit(1), F.length("piece") - length + 1), lambda i: F.substring("piece", i, F.lit(length))))
    windows = pieces.join(crowded, "anchor").select(window.alias("piece"), "id").groupBy("piece").agg(F.min("id").alias("id"))
    return pieces.join(crowded, "anchor", "left_anti").union(windows.select(F.xxhash64("piece").alias("anchor"), "piece", "id"))


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).

    Ids are whole numbers.  ``kept`` is binary, as a repeated string may end inside a character.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                anchors = [np.unique(_pieces(data, Hashes(data), length)[0]) for data in _texts(batch["text"])]
                ids = np.repeat(batch["id"].to_numpy(), [len(a) for a in anchors])
                yield pa.record_batch([pa.array(np.concatenate(anchors)), pa.array(ids)], ["anchor", "id"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, told_before = None, 0, False  # the last anchor, its first id, and whether another id followed
        for batch in batches:
            anchors, ids = batch["anchor"].to_numpy(), batch["id"].to_numpy()
            if not len(ids):
                continue
            begins = np.concatenate([[anchors[0] != last], anchors[1:] != anchors[:-1]])
            starts = np.flatnonzero(begins)
            leaders = np.concatenate([[first], ids[starts]])[np.cumsum(begins)]
            later = ids != leaders
            # The first id is told with the first one that differs from it.
            told = np.flatnonzero(later & ~np.concatenate([[told_before], later[:-1]]))
            yield pa.record_batch([pa.array(np.concatenate([anchors[later], anchors[told]])), pa.array(np.concatenate([ids[later], leaders[told]]))], ["anchor", "id"])
            last, first, told_before = anchors[-1], leaders[-1], later[-1]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            anchors = block["anchor"].to_numpy()
            differs = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            alone = differs[1:] & differs[:-1]
            for rows, find in ((alone, _kept_whole), (~alone, _kept)):
                if rows.any():
                    part = block.filter(pa.array(rows))
                    found = find(part["piece"].to_pylist(), part["id"].to_numpy(), length)
                    yield pa.record_batch([pa.array(c) for c in found], ["_id", "piece", "windows"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, shared, kept in zip(_texts(batch[text]), batch["_anchors"], batch["_kept"]):
                gone = _removed(data, shared.values, kept.values, length) if shared.is_valid else np.zeros(len(data), bool)
                spans = np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            added = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            if rows:
                yield pa.record_batch([*(batch[c] for c in columns), *added], [*columns, *ADDED])

    columns = [c for c in docs.columns if c not in ADDED]
    docs = docs.select(*columns, F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("_id"))
    anchors = docs.where(F.octet_length(text) >= length).select(F.col("_id").alias("id"), F.col(text).alias("text")).mapInArrow(name, "anchor long, id long")
    shared = anchors.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(share, "anchor long, id long")
    # No more than the anchors of one document, so these groups are bounded by it.
    hits = stored(shared.groupBy(F.col("id").alias("_id")).agg(F.collect_set("anchor").alias("_anchors")), "shared_anchors", free_shuffles=True)
    long_enough = F.when(F.octet_length(text) >= length, F.col("_anchors"))
    marked = stored(docs.join(hits, "_id", "left").withColumn("_anchors", long_enough), "marked_documents", free_shuffles=True)

    pieces = _first_pieces(marked, text, length).repartition("anchor").sortWithinPartitions("anchor")
    kept = pieces.mapInArrow(keep, "_id long, piece long, windows long").groupBy("_id").agg(F.collect_list(F.struct("piece", "windows")).alias("_kept"))
    kept = stored(kept, "kept_pieces", free_shuffles=True)
    schema = docs.select(columns).schema
    for column, kind in zip(ADDED, ("binary", "long", "long", "long")):
        schema = schema.add(column, kind)
    empty = F.array().cast("array<struct<piece:long,windows:long>>")
    return marked.join(kept, "_id", "left").withColumn("_kept", F.coalesce("_kept", empty)).mapInArrow(remove, schema)


ADDED = ("kept", "n_bytes", "n_removed", "n_spans")


def _removed(data: np.ndarray, shared: pa.Array, kept: pa.StructArray, length: int) -> np.ndarray:
    """The bytes of a document that earlier documents hold, given its shared anchors and what it keeps."""
    hashes = Hashes(data)
    anchors, starts, ends = _pieces(data, hashes, length)
    hit = np.isin(anchors, shared.to_numpy())
    starts, ends = starts[hit], ends[hit]
    # +1 where a run of windows begins, -1 where it ends
    repeats, keeps = np.zeros(len(data) + 1, np.int64), np.zeros(len(data) + 1, np.int64)
    np.add.at(repeats, starts, 1)
    np.add.at(repeats, ends, -1)
    pieces, windows = (kept.field(i).to_numpy() for i in (0, 1))
    if len(pieces):
        order = np.argsort(pieces, kind="stable")
        pieces, windows = pieces[order], windows[order]
        mine = hashes(starts, ends + length - 1)
        low, high = np.searchsorted(pieces, mine), np.searchsorted(pieces, mine, "right")
        which = np.repeat(np.arange(len(mine)), high - low)
        run = windows[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
        np.add.at(keeps, starts[which] + (run >> 32), 1)
        np.add.at(keeps, starts[which] + (run & 0xFFFFFFFF), -1)
    lost = (np.cumsum(repeats) > 0) & (np.cumsum(keeps) == 0)
    at = np.flatnonzero(lost)
    if len(at) and len(pieces):
        # windows of crowded anchors were judged one by one
        at = at[~np.isin(hashes(at, at + length), pieces)]
    cover = np.zeros(len(data) + 1, np.int64)
    cover[at] += 1
    cover[at + length] -= 1
    return np.cumsum(cover[:-1]) > 0
