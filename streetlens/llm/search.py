"""Ranked lexical search: the best documents for each of a set of queries.

A document's score for a query sums, over the query's terms, the term's weight (higher
for rarer terms) times a share that grows with its count in the document and shrinks
with the document's length.  Weights are whole numbers and so are scores, so equal
documents tie exactly and every run ranks alike.

The queries go to all tasks in blocks; documents never leave theirs.  A first pass
keeps, for every document, its length and the counts of query terms.  The second scores
term at a time, rarest first.  An accumulator is opened for each document that holds a
term, until the terms that are left could not lift a new document to the k-th best
partial score; from then on only the open accumulators are updated, exactly.  Each task
hands on its best ``k`` per query.

Results for odd input: null texts and texts without a term match nothing and count in no
statistic; equal scores are ranked by id, missing ids last; repeated documents are ranked
each on its own; queries equal in id and text are one; queries without a known term give
no rows; further columns are passed over.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetlens.llm.rows import stored

TERMS_AT_ONCE = 200_000  # terms of the queries that go to the tasks together
# ASCII letters and digits and everything beyond ASCII make up terms; only A-Z are put in lower case.
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_TERMS).split()


def _blocks(queries: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries with their different terms, fetched bit by bit."""
    block, size = [], 0
    for query, text in queries.toLocalIterator():
        found = sorted(set(terms(text)))
        if block and size + len(found) > TERMS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((query, found))
        size += len(found)
    if block:
        yield block


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id``, ``length`` in terms, and the numbers and counts of the known terms of every document."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array([x for c in found for x in part(c)], pa.int32())) for part in (dict.keys, dict.values))
            yield pa.record_batch([batch["id"], pa.array(lengths, pa.int64()), *lists], ["id", "length", "terms", "counts"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, length long, terms array<int>, counts array<int>")


def best_scores(gains: list[tuple[np.ndarray, np.ndarray]], n: int, k: int, floor: int = 0) -> np.ndarray:
    """Scores of ``n`` documents; exact for the best ``k`` of those that reach ``floor``.

    ``gains`` has the documents (rising) and their gains for each term, rarest first.
    """
    left = np.cumsum([int(g.max(initial=0)) for _, g in gains][::-1])[::-1]
    scores, open_ones = np.zeros(n, np.int64), None
    for (docs, gain), most in zip(gains, left.tolist()):
        if open_ones is None:
            if n > k:
                floor = max(floor, int(np.partition(scores, n - k)[n - k]))
            # A new document may still tie with the k-th and win by its id.
            if most < floor:
                open_ones = np.flatnonzero(scores)
        if open_ones is None:
            scores[docs] += gain
        elif len(docs):
            at = np.minimum(np.searchsorted(docs, open_ones), len(docs) - 1)
            scores[open_ones] += np.where(docs[at] == open_ones, gain[at], 0)
    return scores


def _rank_block(postings: DataFrame, wanted: list[list[int]], k: int) -> DataFrame:
    """The best documents of every task for each query, given by the numbers of its terms."""
    spark = postings.sparkSession
    n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held = np.zeros(1 + max((t for q in wanted for t in q), default=0), np.int64)
    held[holders["term"].to_numpy()] = holders["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
    rarest_first = spark.sparkContext.broadcast([sorted((t for t in q if held[t]), key=lambda t: (held[t], t)) for q in wanted])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(k, np.int64) for _ in wanted]
        for batch in batches:
            term, count = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["terms"]).to_numpy())
            length = batch["length"].to_numpy()[doc]
            slack = 8 * (10 + 90 * length * n_docs // max(1, n_terms))
            gain = weights[term] * (1_000_000_000 * count.astype(np.int64) // (1000 * count.astype(np.int64) + slack))
            order = np.argsort(term, kind="stable")
            edges = np.searchsorted(term[order], np.arange(len(held) + 1)).tolist()
            doc, gain = doc[order], gain[order]
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(batch["id"], null_placement="at_end").to_numpy()] = np.arange(batch.num_rows)
            rows = []
            for query, own in enumerate(rarest_first.value):
                scores = best_scores([(doc[edges[t] : edges[t + 1]], gain[edges[t] : edges[t + 1]]) for t in own], batch.num_rows, k, int(best[query][0]))
                found = np.flatnonzero(scores >= max(1, int(best[query][0])))
                found = found[np.lexsort((place[found], -scores[found]))][:k]
                best[query] = np.sort(np.concatenate([best[query], scores[found]]))[-k:]
                rows.append((np.full(len(found), query), found, scores[found]))
            query, found, score = (np.concatenate(c).astype(np.int64) for c in zip(*rows))
            yield pa.record_batch([pa.array(query), batch["id"].take(pa.array(found)), pa.array(score)], ["query", "id", "score"])

    return postings.mapInArrow(run, f"query long, id {postings.schema['id'].dataType.simpleString()}, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, named as in the input.

    Each block of queries, ``TERMS_AT_ONCE`` terms at most unless one query has more, is one pass over the documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).cast("binary").alias("text")).distinct()
    kind = queries.schema["query_id"].dataType.simpleString()
    ranked = None
    for block in _blocks(queries):
        numbers = {t: n for n, t in enumerate(sorted({t for _, found in block for t in found}))}
        postings = stored(_postings(docs, numbers), "query_term_postings")
        found = _rank_block(postings, [[numbers[t] for t in own] for _, own in block], k)
        names = spark.createDataFrame([(n, q) for n, (q, _) in enumerate(block)], f"query long, query_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        ranked = top if ranked is None else ranked.union(top)
    if ranked is None:
        ranked = queries.join(docs.select("id"), F.lit(False)).select("query_id", "id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("score"))
    return ranked.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score")
