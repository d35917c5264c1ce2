"""Benchmark passages in documents, found under edits.

The CGK embedding walks over a sequence of words and writes down the word it stands
on; a random bit for each (step, word) says whether it moves on.  Two sequences that
differ by few edits soon fall into step again, so their embeddings differ in few
places: edit distance becomes Hamming distance.  A window starts at every word of a
document; its key is a sample of places of its embedding, and several walks with
several samples each give a near match many chances to share a key with its item.
Keys of an item start at every ``STRIDE``-th of its words, so edits crowded in one part
of it, or a part that is missing, leave the keys of the other parts.
Every document and item that share a key are compared exactly, by the word edit
distance between the item and its best place in the document.

Words are compared in lower case and without punctuation.  In scripts that put no
blanks between words, every character counts as a word.  Items of fewer than
``LEAST_WORDS`` words are too short for samples; they are found by the whole sequence
of their words, so only without edits.

Results for odd input: null and empty texts, and those without any word, match nothing;
repeated rows each get their own result; further columns are passed over.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 8
LEAST_DROPPING_WORDS = 5  # of an item whose documents are dropped
MOST_EDITS = 0.2  # of the item's words
WALKS = 6
KEYS_PER_WALK = 6
SAMPLED = 3
STEPS = 40
STRIDE = 4  # words between the starts of an item's keys
WORDS_AT_ONCE = 1_000_000  # of items searched in one pass; about 100 bytes each in every task
# Han, kana, Thai, Lao, Burmese and Khmer, without their punctuation.
_UNSPACED = (
    "\u3005-\u3007\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
    "\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e50-\u0e59\u0e81-\u0ece\u0ed0-\u0edf"
    "\u1000-\u1049\u1050-\u109d\u1780-\u17d3\u17e0-\u17e9"
)
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(r"\w+")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_WINDOWS = 1 << 14
_MEETING_STEPS = (0, 2, 6, 14)  # after which windows that have met go on as one
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    word = _WORD if text.isascii() or not _CHARACTER.search(text) else _WORD_OR_CHARACTER
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word.findall(text)), np.uint64)


@cache
def walks() -> list[tuple[np.uint64, list[list[int]]]]:
    """Each walk's factor and, for each of its keys, the steps sampled; early keys suit short items and edits near the end."""
    draw = np.random.default_rng(7)
    reach = np.linspace(10, STEPS, KEYS_PER_WALK).astype(int)
    sampled = [[np.sort(draw.choice(r, SAMPLED, replace=False)).tolist() for r in reach] for _ in range(WALKS)]
    return [(np.uint64(2 * int(np.random.default_rng(n).integers(1 << 62)) + 1), keys) for n, keys in enumerate(sampled)]


class Sample(NamedTuple):
    """Where every window stands at one step: windows that have met share a place from then on."""

    places: np.ndarray
    shared: np.ndarray | None  # the entry of ``places`` for each window; by default its own

    def spread(self, values: np.ndarray) -> np.ndarray:
        """A value per place, for each window."""
        return values if self.shared is None else values.take(self.shared, mode="clip")

    def of(self, windows: np.ndarray) -> np.ndarray:
        return self.places[windows if self.shared is None else self.shared[windows]]


def _walk(moves: np.ndarray, starts: np.ndarray, wanted: set[int]) -> dict[int, Sample]:
    """The places at the wanted steps.  ``moves`` has a random bit per word for each step; ``starts`` rise."""
    at, shared, seen = starts, None, {}
    for step in range(max(wanted) + 1):
        if step in wanted:
            seen[step] = Sample(at, shared)
        # Every place lies within the codes; "clip" merely spares numpy the check.
        move = moves.take(at, mode="clip")
        move >>= np.uint64(63 - step)
        move &= np.uint64(1)
        at = at + move.view(np.int64)
        if step in _MEETING_STEPS and len(at):
            first = np.concatenate([[True], at[1:] != at[:-1]])
            entry = np.cumsum(first) - 1
            at, shared = at[first], entry if shared is None else entry.take(shared, mode="clip")
    return seen


def window_keys(codes: np.ndarray, starts: np.ndarray, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For every key the windows that have it, its value in each, and the places that it samples there.

    ``codes`` must go on for ``STEPS`` words after the last start.  ``known`` marks the
    words that matter: windows where a key samples any other are passed over.
    """
    for walk, (factor, keys) in enumerate(walks()):
        # One fresh random bit per word and step: the top bits of the word's code times an odd number.
        seen = _walk(codes * factor, starts, {s for key in keys for s in key})
        told = {} if known is None else {step: sample.spread(known[sample.places]) for step, sample in seen.items()}
        for n, key in enumerate(keys):
            windows = np.arange(len(starts)) if known is None else np.flatnonzero(np.logical_and.reduce([told[s] for s in key]))
            places = [seen[s].of(windows) for s in key]
            yield windows, key_value(walk * KEYS_PER_WALK + n, (codes[p] for p in places)), places


def key_value(number: int, words: Iterable[np.ndarray]) -> np.ndarray:
    """The value of the key with this number, from the codes of its words."""
    value = np.uint64(number)
    for codes in words:
        value = value ^ codes
        value *= _ODD
        value ^= value >> np.uint64(29)
    return value


def whole_keys(lengths: Iterable[int], codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Values of keys made of all words of an item of each length."""
    for n in lengths:
        yield key_value(WALKS * KEYS_PER_WALK + n, (codes[starts + k] for k in range(n)))


def best_place(item: list[int], words: list[int]) -> tuple[int, int]:
    """The least edit distance between the item and any run of words, and where the first such run ends.

    Bit-parallel dynamic programming: a bit per word of the item.
    """
    where: dict[int, int] = {}
    for i, w in enumerate(item):
        where[w] = where.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, w in enumerate(words, 1):
        same = where.get(w, 0)
        vertical = same | down
        diagonal = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


def best_near(item: list[int], words: np.ndarray, starts: list[int]) -> tuple[int, int]:
    """``best_place`` in the surroundings of windows that start at ``starts``, which rise.

    A window may start at any word of the item, so the item may lie before or after it.
    """
    best, last = (len(item), 0), -1
    allowed = int(MOST_EDITS * len(item))
    reach = len(item) + allowed
    for start in starts:
        if start > last and best[0]:
            begin, last = max(0, start - reach), start + len(item)
            near = words[begin : last + reach].tolist()
            # Each word of the item that is nowhere near costs an edit.
            if len(item) - sum(map(set(near).__contains__, item)) <= allowed:
                distance, end = best_place(item, near)
                best = min(best, (distance, begin + end))
    return best


class Index(NamedTuple):
    """Items by their keys: sorted key values with the item of each, and bit maps of what the values and the items' words begin with.

    ``short`` has the lengths of the items that are found by all their words.
    """

    items: list[tuple[object, list[int]]]
    values: np.ndarray
    owners: np.ndarray
    first_bits: np.ndarray
    word_bits: np.ndarray
    short: list[int]


def index_items(items: list[tuple[object, str | None]]) -> Index:
    coded = [(i, c) for i, text in items if len(c := word_codes(text))]
    values, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for n, (_, codes) in enumerate(coded):
        if len(codes) < LEAST_WORDS:
            values += whole_keys([len(codes)], codes, np.zeros(1, np.int64))
            owners.append(np.array([n]))
            continue
        padded = np.concatenate([codes, np.zeros(STEPS, np.uint64)])
        for _, value, places in window_keys(padded, np.arange(0, len(codes), STRIDE)):
            # Keys that reach past the item or rest on one word twice say too little.
            told = (places[-1] < len(codes)) & np.all(np.diff(places, axis=0) > 0, axis=0)
            values.append(np.unique(value[told]))
            owners.append(np.full(len(values[-1]), n))
    values, owners = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(values)
    first_bits, word_bits = np.zeros(1 << 20, bool), np.zeros(1 << 22, bool)
    first_bits[values >> np.uint64(44)] = True
    for _, codes in coded:
        word_bits[codes >> np.uint64(42)] = True
    short = sorted({len(c) for _, c in coded if len(c) < LEAST_WORDS})
    return Index([(i, c.tolist()) for i, c in coded], values[order], owners[order], first_bits, word_bits, short)


def candidates(index: Index, codes: np.ndarray) -> list[tuple[int, int]]:
    """(window start, item) wherever a window and an item share a key, in order."""
    padded = np.concatenate([codes, np.zeros(STEPS, np.uint64)])
    known = index.word_bits[padded >> np.uint64(42)]
    found = [np.empty(0, np.int64)]
    for at in range(0, len(codes), _WINDOWS):
        part = padded[at : at + _WINDOWS + STEPS]
        starts = np.arange(len(part) - STEPS)
        sampled = ((windows, value) for windows, value, _ in window_keys(part, starts, known[at : at + len(part)]))
        for windows, value in chain(sampled, ((starts, v) for v in whole_keys(index.short, part, starts))):
            hit = np.flatnonzero(index.first_bits.take((value >> np.uint64(44)).view(np.int64), mode="clip"))
            low, high = (np.searchsorted(index.values, value[hit], side) for side in ("left", "right"))
            each = high - low
            owners = index.owners[np.repeat(high - np.cumsum(each), each) + np.arange(each.sum())]
            found.append((at + np.repeat(windows[hit], each)) * len(index.items) + owners)
    starts, items = np.divmod(np.unique(np.concatenate(found)), max(1, len(index.items)))
    return list(zip(starts.tolist(), items.tolist(), strict=True))


def _search(docs: DataFrame, items: list[tuple[object, str | None]], item_type: str, doc_id: str, text: str) -> DataFrame:
    index = index_items(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [word_codes(t) for t in batch.column(1).to_pylist()]
            ends = list(accumulate(len(t) + 1 for t in texts))
            codes = np.concatenate([x for t in texts for x in (t, [np.uint64(1)])])  # a word of no document parts them
            starts: dict[tuple[int, int], list[int]] = {}
            for start, n in candidates(index, codes):
                doc = bisect_right(ends, start)
                starts.setdefault((doc, n), []).append(start - (ends[doc - 1] if doc else 0))
            rows = []
            for (doc, n), near in sorted(starts.items()):
                item, words = index.items[n]
                distance, end = best_near(words, texts[doc], near)
                if distance <= MOST_EDITS * len(words):
                    rows.append((doc, item, len(words), distance, end))
            place, *columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(place, pa.int64())), pa.array(columns[0], out[1].type), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names,
            )

    names = [doc_id, "item_id", "item_words", "edits", "end_word"]
    out = pa.schema([("a", pa.int64()), ("b", pa.string() if item_type == "string" else pa.int64())])
    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {id_type}, item_id {item_type}, item_words long, edits long, end_word long")


def item_blocks(items: Iterable[tuple[object, str | None]], most_words: int) -> Iterator[list[tuple[object, str | None]]]:
    """Items that have words, in blocks of at most ``most_words`` words; a longer item is a block of its own."""
    block, held = [], 0
    for item, text in items:
        words = len(word_codes(text))
        if block and held + words > most_words:
            yield block
            block, held = [], 0
        if words:
            block.append((item, text))
            held += words
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item that it holds within ``MOST_EDITS``, short items without edits: word edits, and the word where the best match ends.

    Item ids are whole numbers or text.  Items are sent to all tasks in blocks of
    ``WORDS_AT_ONCE`` words at most; each block is one more pass over the documents.
    """
    rows = benchmark.select(F.col(item_id), F.col(item_text))
    item_type = "string" if rows.dtypes[0][1] == "string" else "long"
    found = docs.sparkSession.createDataFrame([], f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, item_id {item_type}, item_words long, edits long, end_word long")
    for n, block in enumerate(item_blocks(rows.orderBy(item_id, item_text).toLocalIterator(), WORDS_AT_ONCE)):
        part = _search(docs, block, item_type, doc_id, text)
        found = found.union(part) if n else part
    return found


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_DROPPING_WORDS
) -> DataFrame:
    """Keep documents that hold no benchmark item of ``least_words`` or more; rows without an id stay.

    Shorter items, such as "Yes." or a name, stand in documents that have nothing to do with them.
    """
    leaked = leaked_items(docs, benchmark, doc_id, text).where(F.col("item_words") >= least_words)
    return docs.join(leaked.select(doc_id).distinct(), doc_id, "left_anti").select(docs.columns)
