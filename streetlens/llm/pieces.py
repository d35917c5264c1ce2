"""SentencePiece encoding and decoding with the pieces as a table.

Texts fall into units that no piece crosses, most of them words.  Units are counted, and
each frequent one is encoded once, as a lattice: its substrings are exploded, joined to the
piece table, and grouped by unit into edges; folds over the edges pick the path.  For
unigram models that is the Viterbi fold.  For byte-pair models the scores only rank
merges, and the best sum of ranks is not what such a model encodes, so the fold
carries out the merges on the same edges, best first.  One pass over the edges is enough
if every piece can be built from better ones.  Merged ids equal the library's; of unigram
paths whose scores differ by rounding only, the library may pick another.

Texts are then put together from their units where they lie.  The frequent encodings, up to
``COMMON_UNITS``, go to every task.  Nearly every text holds a rare unit too; bringing these
together would shuffle all texts, so a rare unit is merged, or its lattice folded, where it occurs.
Units over ``LONGEST_UNIT`` characters, such as encoded files, and units with a piece that
needs a worse one, such as 16 blanks in a row, are encoded by the library itself where they
occur.

Needs a model without text normalisation that marks blanks with U+2581 and adds one
in front; others are refused.  As with the library, a U+2581 in the text decodes to a
blank.

Results for odd input: null and empty texts encode to no pieces; rows equal in id and
text get equal results; further columns are kept, except ``ids``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from streetlens.llm.rows import let, stored

BLANK = "▁"
COMMON_UNITS = 100_000
LONGEST_UNIT = 60
_COUNTED_AT_ONCE = 200_000
_SENT_AT_ONCE = 10_000
_BYTES_AT_ONCE = 500_000
_ROWS_AT_ONCE = 200
# The Latin letters, all of which take one or two bytes.
_LATIN = np.array([re.match("[A-Za-zÀ-ÖØ-öø-ɏ]", chr(c)) is not None for c in range(0x800)])
_NO_JOIN = np.iinfo(np.int64).max


class Model(NamedTuple):
    proto: bytes
    merges: bool  # a byte-pair model
    pieces: list[tuple[str, int, float]]
    first_byte: int  # the id of byte 0
    letters: bool  # no piece holds both Latin letters and other signs, so units don't either
    unordered: list[str]  # pieces that can't be merged from better ones


class _Joins(NamedTuple):
    """What merging needs to know of the pieces.  Parts are numbered; 0 is any character that no piece holds."""

    characters: np.ndarray  # the part that a character is, by code point
    ids: np.ndarray  # the piece id of a part, or -1
    first: np.ndarray  # where the pairs of a bucket begin
    deepest: int  # the most pairs in a bucket
    pairs: np.ndarray  # parts that make a piece side by side, as left << 32 | right, by bucket and value
    made: np.ndarray  # the part that each pair makes
    rank: np.ndarray  # of the part that each pair makes: the lower, the earlier it is merged


def _bucket(pairs: np.ndarray) -> np.ndarray:
    """Spreads pairs over 2 ** 18 buckets, as a binary search among all pairs takes longer than the merging."""
    return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def _joins(pieces: list[tuple[str, int, float]]) -> _Joins:
    ids, scores = {p: i for p, i, _ in pieces}, {p: s for p, _, s in pieces}
    part = {p: n for n, p in enumerate(sorted({*ids, *"".join(ids)}), 1)}
    characters = np.zeros(max(ord(p) for p in part if len(p) == 1) + 2, np.int64)
    for p, n in part.items():
        if len(p) == 1:
            characters[ord(p)] = n
    ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
    found = [(part[p[:i]] << 32 | part[p[i:]], part[p], ranks[scores[p]]) for p in ids for i in range(1, len(p)) if p[:i] in part and p[i:] in part]
    pairs = np.array(found, np.int64).reshape(-1, 3)
    bucket = _bucket(pairs[:, 0])
    by_bucket = np.lexsort((pairs[:, 0], bucket))
    first = np.searchsorted(bucket[by_bucket], np.arange(2**18))
    pairs, made, rank = np.vstack([pairs[by_bucket], (_NO_JOIN, 0, 0)]).T.copy()
    return _Joins(characters, np.array([-1, *(ids.get(p, -1) for p in part)], np.int32), first, np.bincount(bucket, minlength=1).max(), pairs, made, rank)


def _merge(units: list[str], joins: _Joins, first_byte: int) -> pa.ListArray:
    """The ids of each unit after all merges, best first, then from the left.

    All units take a step at a time together.  A line feed, which no piece holds, parts them.
    """
    codes = np.frombuffer("\n".join([*units, ""]).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *(len(u) + 1 for u in units)])
    parts = joins.characters[np.minimum(codes, len(joins.characters) - 1)]
    left, right = np.arange(len(parts)) - 1, np.arange(len(parts)) + 1
    right[-1:] = 0
    made = np.zeros_like(parts)

    def order(at: np.ndarray) -> np.ndarray:
        """When the parts at these places join their right neighbours; notes what they make."""
        pair = parts[at] << 32 | parts[right[at]]
        found = joins.first[_bucket(pair)]
        for _ in range(1, joins.deepest):
            found += joins.pairs[found] < pair
        made[at] = joins.made[found]
        return np.where(joins.pairs[found] == pair, joins.rank[found] << 32 | at, _NO_JOIN)

    turn = order(np.arange(len(parts)))
    kept = np.ones(len(parts), bool)
    kept[starts[1:] - 1] = False
    while len(units):
        least = np.minimum.reduceat(turn, starts[:-1])
        at = least[least < _NO_JOIN] & 0xFFFFFFFF
        if not len(at):
            break
        gone = right[at]
        parts[at], kept[gone], turn[gone] = made[at], False, _NO_JOIN
        right[at] = right[gone]
        left[right[at]] = at
        turn[at], turn[left[at]] = order(at), order(left[at])

    ids = joins.ids[parts]
    # A character that is no piece is encoded as its bytes.
    plain = kept & (ids < 0)
    size = kept.astype(np.int64)
    size[plain] += sum((codes[plain] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
    ids = np.repeat(ids, size)
    ids[np.repeat(plain, size)] = np.frombuffer(codes[plain].tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32) + first_byte
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size))[starts].astype(np.int32)), pa.array(ids))


def _cheapest(unit: str, cost: dict[str, float], longest: int, unknown: float) -> list[str]:
    """The pieces on the path with the least sum of costs, found as in ``_viterbi``."""
    best = [(0.0, 0, 1)]  # the least sum up to a place, the length of its last piece, and the cuts as bits
    for end in range(1, len(unit) + 1):
        costs = ((start, cost.get(unit[start:end], unknown if start == end - 1 else None)) for start in range(max(0, end - longest), end))
        best.append(min((best[start][0] + c, end - start, best[start][2] | 1 << end) for start, c in costs if c is not None))
    return [unit[a:b] for a, b in pairwise(i for i in range(len(unit) + 1) if best[-1][2] >> i & 1)]


def _unordered(cost: dict[str, float]) -> list[str]:
    """Pieces that merging in order of cost, each piece once, does not arrive at."""

    def merged(piece: str) -> bool:
        n = len(piece)
        cuts = (1 << n + 1) - 1
        for _, start, end in sorted((cost[piece[i:j]], i, j) for i in range(n) for j in range(i + 2, n + 1) if piece[i:j] in cost):
            ends, inside = 1 << start | 1 << end, (1 << end) - (1 << start + 1)
            if cuts & ends == ends and (cuts & inside).bit_count() == 1:
                cuts &= ~inside
        return cuts == 1 | 1 << n

    return [p for p in cost if not merged(p)]


def read_model(path: str) -> Model:
    with open(path, "rb") as f:
        proto = f.read()
    model = ModelProto.FromString(proto)
    spec = model.normalizer_spec
    kinds = ModelProto.SentencePiece
    first_byte = next((i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE), -1)
    if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or first_byte < 0:
        raise ValueError("only models without normalisation, with a leading blank and with byte pieces are supported")
    pieces = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
    # With letters apart, units are fewer.
    whole = pa.array([p.replace(BLANK, " ") for p, *_ in pieces])
    letters = next(x for x in (True, False) if len(_cut(whole, x)[0]) == len(pieces))
    merges = model.trainer_spec.model_type == 2
    return Model(proto, merges, pieces, first_byte, letters, _unordered({p: -s for p, _, s in pieces}) if merges else [])


def _in_parts(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, as a batch of texts takes many times its size while it is split."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1
        yield from (batch.slice(a, b - a) for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]) if a < b)


def _cut(texts: pa.StringArray, letters: bool) -> tuple[pa.StringArray, np.ndarray]:
    """The units of all texts, and the place of each text's first one, with the end.

    A unit is a run of signs other than blanks, with the blanks before it; ``letters`` tells
    Latin letters from other signs.
    """
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    octets = np.frombuffer(data or b"", np.uint8)[: begins[-1]]
    kinds = np.where(np.arange(256) == ord(" "), 0, 1).astype(np.uint8)
    if letters:
        kinds[:128] += _LATIN[:128]
    kind = kinds[octets]
    if letters:
        lead = np.flatnonzero((octets >= 0xC2) & (octets < 0xE0))
        lead = lead[_LATIN[(octets[lead].astype(np.int32) & 0x1F) << 6 | octets[lead + 1] & 0x3F]]
        kind[lead] = kind[lead + 1] = 2
    first = np.zeros(len(octets) + 1, bool)
    first[1:-1] = (kind[1:] != kind[:-1]) & (kind[:-1] != 0)
    first[begins] = True  # also marks the end
    places = np.flatnonzero(first).astype(np.int32)
    return pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), data), np.searchsorted(places, begins)


def _split(model: Model, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The units of the texts, with a blank in front of each text, as in ``_cut``."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), BLANK, " ")
    return _cut(pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, ""), model.letters)


def _in_lattice(model: Model, units: pa.StringArray) -> pa.BooleanArray:
    """Which units, with blanks marked, the lattice encodes."""
    fits = pc.less_equal(pc.utf8_length(units), LONGEST_UNIT)
    for p in model.unordered:
        fits = pc.and_not(fits, pc.match_substring(units, p))
    return fits


def count_units(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Distinct units that the lattice encodes, and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[pa.RecordBatch] = []

        def counted() -> Iterator[pa.RecordBatch]:
            if seen:
                sums = pa.Table.from_batches(seen).group_by("unit", use_threads=False).aggregate([("n", "sum")])
                yield from sums.rename_columns(["unit", "n"]).to_batches(_SENT_AT_ONCE)
            seen.clear()

        for rows in _in_parts(batches, text):
            units, n = _split(model, rows.column(text))[0].value_counts().flatten()
            units = pc.replace_substring(units, " ", BLANK)
            seen.append(pa.RecordBatch.from_arrays([units, n], ["unit", "n"]).filter(_in_lattice(model, units)))
            if sum(s.num_rows for s in seen) > _COUNTED_AT_ONCE:
                yield from counted()
        yield from counted()

    return docs.select(text).mapInArrow(count, "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))


def _bit(place: Column) -> Column:
    """Cuts are kept as bits: bit i stands for the place before character i."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _merged(edges: Column, length: Column) -> Column:
    """The cuts between pieces after all merges; ``edges`` come best first, then from the left."""
    # Two neighbouring pieces make this one: its ends are cuts, with one cut between them.
    joins = lambda e, cuts: (F.bit_count(cuts.bitwiseAND(e.inside)) == 1) & (cuts.bitwiseAND(e.ends) == e.ends)
    return F.aggregate(edges, _bit(length + 1) - 1, lambda cuts, e: F.when(joins(e, cuts), cuts.bitwiseAND(F.bitwise_not(e.inside))).otherwise(cuts))


def _viterbi(edges: Column, length: Column) -> Column:
    """The cuts on the path with the least sum of costs.

    The fold keeps, for every place, the least sum up to it and the cuts on the way.
    """
    state = lambda total, length, cuts: F.struct(total.cast("double").alias("total"), length.cast("int").alias("length"), cuts.cast("long").alias("cuts"))

    def step(best: Column, end: Column) -> Column:
        reach = lambda e: let(F.get(best, e.start), lambda b: state(b.total + e.cost, end - e.start, b.cuts.bitwiseOR(_bit(end))))
        return F.array_append(best, F.array_min(F.transform(F.filter(edges, lambda e: e.end == end), reach)))

    start = F.array(state(F.lit(0), F.lit(0), F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), length), start, step, lambda best: F.element_at(best, -1).cuts)


def encode_units(units: DataFrame, model: Model) -> DataFrame:
    """``unit`` and ``ids`` of distinct units."""
    spark = units.sparkSession
    # The vocabulary bounds this table, whatever the corpus.
    table = F.broadcast(spark.createDataFrame([(p, i, -s) for p, i, s in model.pieces], "piece string, id int, cost double"))
    longest = max(len(p) for p, *_ in model.pieces)
    unknown = max(-s for *_, s in model.pieces) + 10
    # Units are few bytes but many edges, so they are dealt to all cores before they grow.
    units = units.repartition(spark.sparkContext.defaultParallelism, "unit")
    length = F.length("unit")
    starts = units.select("unit", F.explode(F.sequence(F.lit(0), length - 1)).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.col("start") + 1, F.least(length, F.col("start") + longest))).alias("end"))
    found = spans.withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("end") - F.col("start"))).join(table, "piece", "left")
    # A character that is no piece has an edge too; its bytes stand for it.
    found = found.where("id is not null or end = start + 1")
    start, end = F.col("start"), F.col("end")
    edge = F.struct(
        F.coalesce("cost", F.lit(unknown)).alias("cost"), "start", "end", "id",
        _bit(start).bitwiseOR(_bit(end)).alias("ends"), (_bit(end) - _bit(start + 1)).alias("inside"),
    )
    # The rows of a unit are still together, so this grouping needs no shuffle.
    lattice = found.groupBy("unit").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    cuts = (_merged if model.merges else _viterbi)(F.col("edges"), length)
    on_path = lambda cuts: F.filter("edges", lambda e: cuts.bitwiseAND(e.ends.bitwiseOR(e.inside)) == e.ends)
    path = F.sort_array(F.transform(let(cuts, on_path), lambda e: F.struct(e.start.alias("start"), e.id.alias("id"))))
    octets = lambda c: F.transform(F.sequence(F.lit(1), F.octet_length(c)), lambda i: F.conv(F.hex(F.substring(F.encode(c, "UTF-8"), i, F.lit(1))), 16, 10).cast("int") + model.first_byte)
    ids = F.transform(path, lambda e: F.when(e.id.isNull(), octets(F.substring("unit", e.start + 1, F.lit(1)))).otherwise(F.array(e.id)))
    return lattice.select("unit", F.flatten(ids).alias("ids"))


def _frequent(counted: DataFrame) -> DataFrame:
    """The most frequent units, ``COMMON_UNITS`` at most; of units equally frequent all or none."""
    # Few counts differ: n of them need a corpus of n * n / 2 units.
    counts = counted.groupBy("n").agg(F.count("*").alias("units")).orderBy(F.desc("n")).toArrow()
    fits = np.cumsum(counts["units"].to_numpy()) <= COMMON_UNITS
    return counted.where(F.col("n") >= int(counts["n"].to_numpy()[fits].min())) if fits.any() else counted.limit(0)


def encode(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``ids``, the pieces of the text."""
    top = encode_units(_frequent(stored(count_units(docs, model, text), "counted_units", free_shuffles=True)), model).toArrow()
    common = docs.sparkSession.sparkContext.broadcast((
        pc.replace_substring(top["unit"].combine_chunks().cast(pa.string()), BLANK, " "),
        top["ids"].combine_chunks().cast(pa.list_(pa.int32())),
        _joins(model.pieces) if model.merges else None,
    ))
    docs = docs.drop("ids")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, known_ids, joins), library = common.value, SentencePieceProcessor(model_proto=model.proto)
        # After a line feed, which no piece holds, a unit gets no blank in front.
        skip = len(library.encode("\n"))
        if not joins:
            cost, number = {p: -s for p, _, s in model.pieces}, {p: i for p, i, _ in model.pieces}
            longest, unknown = max(map(len, cost)), max(cost.values()) + 10

        def best(units: list[str]) -> pa.ListArray:
            if joins:
                return _merge(units, joins, model.first_byte)
            paths = (_cheapest(u, cost, longest, unknown) for u in units)
            ids = [[i for p in path for i in ([number[p]] if p in number else [model.first_byte + o for o in p.encode()])] for path in paths]
            return pa.array(ids, pa.list_(pa.int32()))

        for batch in _in_parts(batches, text):
            units, first = _split(model, batch.column(text))
            units = units.dictionary_encode()
            place = pc.index_in(units.dictionary, known)
            rare = pc.replace_substring(units.dictionary.filter(place.is_null()), " ", BLANK)
            fits = _in_lattice(model, rare)
            others = [library.encode("\n" + u.replace(BLANK, " "))[skip:] for u in rare.filter(pc.invert(fits)).to_pylist()]
            found = pa.concat_arrays([known_ids, best(rare.filter(fits).to_pylist()), pa.array(others, pa.list_(pa.int32()))])
            # The rare units follow the known ones: first those of the lattice, then the library's.
            place, fits = pc.fill_null(place, -1).to_numpy().copy(), fits.to_numpy(zero_copy_only=False)
            place[place < 0] = len(known) + np.argsort(np.argsort(~fits, kind="stable"))
            ids = found.take(pa.array(place[units.indices.to_numpy()]))
            ids = pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(assemble, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: Model, into: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for."""
    table = {i: p.encode() for p, i, _ in model.pieces} | {model.first_byte + b: bytes([b]) for b in range(256)}
    nothing = max(table) + 1  # stands for ids without a text
    pieces = pa.array([table.get(i, b"") for i in range(nothing + 1)], pa.binary())

    def texts(ids: pa.Array) -> pa.Array:
        flat = pc.fill_null(ids.flatten(), nothing).to_numpy(zero_copy_only=False)
        found = pieces.take(pa.array(np.where((flat < 0) | (flat > nothing), nothing, flat)))
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
        # The pieces lie side by side already, so texts only need their bounds.
        _, offsets, data = found.buffers()
        bounds = np.frombuffer(offsets, np.int32)[ends]
        joined = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), data])
        try:
            decoded = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that cut a character
            decoded = pa.array([t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(pc.replace_substring(decoded, BLANK, " "), 1)

    # Only the ids go to Python, not the texts and other columns beside them.  Texts go back a few at a time.
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (texts(ids.slice(at, _ROWS_AT_ONCE)) for at in range(0, len(ids), _ROWS_AT_ONCE))

    return encoded.drop(into).withColumn(into, run("ids"))
