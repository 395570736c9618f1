"""Rank documents for many queries at once, adding up what several queries ask for only once.

Queries share terms.  Terms that the same queries hold make one sum per document, and sums that several queries need
together are joined step by step, so that each is formed once and queries take what is ready.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.llm.storage import written
from saldo.llm.words import per_slice, split_words

# Terms of all queries, counted once per query, that one pass over the documents answers, about.
BLOCK_TERMS = 10_000
# Sums that a task holds at once.
HELD_SUMS = 1 << 21
# Groups of tasks whose best documents are compared before all are.
FIRST_ROUND = 64
# ASCII letters and digits and all other bytes make up terms; A to Z count as a to z.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
TERM_BYTES[65:91] += 32


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into terms: the distinct ones, which each running one is, and the offsets of the texts."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    plain = TERM_BYTES[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]] if data else np.zeros(0, np.uint8)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)))


@dataclass
class QueryPlan:
    """How the sums of a block of queries build on each other.

    `terms` belong to the first sums as `sum_of` says.  Each pair of `joins` makes one more sum, and a query's score is
    the total of its `parts`.
    """

    queries: list[int]
    terms: list[str]
    sum_of: np.ndarray
    joins: list[tuple[int, int]]
    parts: list[np.ndarray]

    def sums(self) -> int:
        return int(self.sum_of.max(initial=-1)) + 1 + len(self.joins)


def plan_queries(holders: dict[str, list[int]]) -> QueryPlan:
    """Find the sums that queries share; `holders` has the queries of each term.

    Terms with the same queries make one sum.  Then pairs of sums that the most queries need together are joined for
    these, as long as two queries do.
    """
    terms = sorted(holders)
    queries = sorted({query for held in holders.values() for query in held})
    number = {query: i for i, query in enumerate(queries)}
    groups: dict[tuple, int] = {}
    sum_of = np.array([groups.setdefault(tuple(sorted(set(holders[term]))), len(groups)) for term in terms], np.int64)
    needs = np.zeros((len(groups), len(queries)), bool)
    for held, group in groups.items():
        needs[group, [number[query] for query in held]] = True
    joins: list[tuple[int, int]] = []
    while True:
        shared = np.flatnonzero(needs.sum(axis=1) > 1)
        wide = needs[shared].astype(np.float32)
        common = np.triu(wide @ wide.T, 1)
        left, right = np.nonzero(common > 1)
        if not len(left):
            return QueryPlan(queries, terms, sum_of, joins, [np.flatnonzero(column) for column in needs.T])
        free, made = np.ones(len(shared), bool), []
        for pair in np.argsort(-common[left, right], kind="stable"):
            a, b = left[pair], right[pair]
            if free[a] and free[b]:
                free[a] = free[b] = False
                both = needs[shared[a]] & needs[shared[b]]
                needs[shared[a]] &= ~both
                needs[shared[b]] &= ~both
                made.append(both)
                joins.append((int(shared[a]), int(shared[b])))
        needs = np.vstack([needs, *made])


def _best(query: np.ndarray, score: np.ndarray, standing: np.ndarray, most: int) -> np.ndarray:
    """Which scores are among the `most` highest of their query; of equal ones, those that stand first."""
    order = np.lexsort((standing, -score, query))
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def _answer(counts: DataFrame, plan: QueryPlan, most: int) -> DataFrame:
    """The best documents of each task for every query of the plan: query, doc_id and score."""
    totals = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    docs, words = totals["docs"], totals["terms"] or 0
    frequency = np.zeros(len(plan.terms), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[term] = held
    weight = np.floor(1000 * np.log((2 * docs + 2) / (2 * frequency + 1))).astype(np.int64)
    shared = counts.sparkSession.sparkContext.broadcast((plan, weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weight = shared.value
        first, rows = plan.sums() - len(plan.joins), max(1, HELD_SUMS // plan.sums())
        least = np.ones(len(plan.queries))
        for batch in batches:
            # Where each row stands by doc_id, null last.
            standing = np.empty(batch.num_rows, np.int64)
            standing[pc.sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(batch.num_rows)
            found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                size = part.num_rows
                lists = part.column("terms")
                owner = np.repeat(np.arange(size), pc.list_value_length(lists).to_numpy())
                term, times = lists.flatten().to_numpy(), part.column("times").flatten().to_numpy().astype(np.int64)
                length = 50 + 50 * part.column("n").to_numpy() * docs // words
                gain = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
                # Sums stay far below 2**53, so that floats hold them exactly.
                sums = np.empty((plan.sums(), size))
                sums[:first] = np.bincount(plan.sum_of[term] * size + owner, gain, first * size).reshape(first, size)
                for made, (a, b) in enumerate(plan.joins, first):
                    np.add(sums[a], sums[b], out=sums[made])
                scores = np.stack([sums[own].sum(axis=0) for own in plan.parts])
                if size > most:
                    least = np.maximum(least, np.partition(scores, size - most, axis=1)[:, size - most])
                query, row = np.nonzero(scores >= least[:, None])
                found = [np.append(*pair) for pair in zip(found, (query, scores[query, row], row + begin), strict=True)]
                best = _best(found[0], found[1], standing[found[2]], most)
                found = [column[best] for column in found]
            query, value, row = found
            names = np.array(plan.queries)
            yield pa.RecordBatch.from_pydict(
                {"query": names[query], "doc_id": batch.column("doc_id").take(pa.array(row)), "score": value.astype(np.int64)}
            )

    return counts.filter("size(terms) > 0").mapInArrow(score, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The `most` highest-scoring documents for the text of every query.

    Terms are runs of ASCII letters and digits and of any other characters above ASCII, A to Z in lower case.  A
    document gains for each distinct term of the query: more for rare terms and for repeats, less in long documents.
    All statistics are those of `docs`.

    `queries` has `item_id` and `text`, `docs` has `doc_id` and `text`; other columns are ignored.  Returns item_id,
    rank (from 1), doc_id and score, for scores above 0; equal scores rank by doc_id, null last.  Null texts have no
    terms.  Repeated rows of either table count one by one.
    """
    asked = written(queries.select("item_id", "text", F.monotonically_increasing_id().alias("query")), "queries")

    def own_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, codes, offsets = split_terms(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        pairs = np.unique(np.stack((row, codes), axis=1), axis=0)
        return pa.RecordBatch.from_pydict({"query": batch.column("query").take(pa.array(pairs[:, 0])), "term": terms.take(pa.array(pairs[:, 1])).cast(pa.string())})

    held = written(asked.select("query", "text").mapInArrow(per_slice(own_terms), "query long, term string"), "query-terms")
    blocks = -(-held.count() // BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    for block in range(blocks):
        rows = held.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).groupBy("term").agg(F.collect_list("query")).collect()
        if rows:
            found = found.union(_search(docs, plan_queries(dict(map(tuple, rows))), most))
    best = [F.desc("score"), F.col("doc_id").asc_nulls_last()]
    some = Window.partitionBy("query", "task").orderBy(*best)
    # Each task returns a few documents per query; comparing them in groups first keeps the last round small.
    near = found.withColumn("task", F.spark_partition_id() % FIRST_ROUND).withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= most)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).filter(F.col("rank") <= most)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, plan: QueryPlan, most: int) -> DataFrame:
    """Count the plan's terms in every document once, and score the documents by the counts."""
    shared = docs.sparkSession.sparkContext.broadcast(plan.terms)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, codes, offsets = split_terms(batch.column("text"))
        wanted = pc.fill_null(pc.index_in(terms, value_set=pa.array(shared.value, pa.string())), -1).to_numpy(zero_copy_only=False)
        term = wanted[codes] if len(wanted) else np.zeros(0, np.int64)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        pairs, times = np.unique(row[term >= 0] * len(shared.value) + term[term >= 0], return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(shared.value)), pa.int32())
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n": pa.array(np.diff(offsets), pa.int64()),
                "terms": pa.ListArray.from_arrays(bounds, pa.array(pairs % len(shared.value), pa.int32())),
                "times": pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32())),
            }
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = texts.mapInArrow(per_slice(count), "doc_id long, n long, terms array<int>, times array<int>")
    return _answer(written(counts, "term-counts"), plan, most)
