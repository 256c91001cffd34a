"""Ranked lexical search of many queries at once, sharing the work on terms that queries have in common.

A document's score for a query is a sum over the query's terms. Sets of terms
that several queries share are found first; for each, documents get one
partial sum, and the queries' scores are put together from these along a graph
in which every node adds two earlier ones.
"""

from __future__ import annotations

import math
import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import id_or_min, null_if_min, slices, stored
from .terms import binaries, find_terms

BATCH_BYTES = 4 << 20
# Queries that share one pass over the documents.
BLOCK_QUERIES = 512
# Partial sums that a task holds at once.
MOST_SUMS = 4 << 20
# Sharing is looked for among this many sets of terms, those of most queries; the others are added singly.
MINED_SETS = 1500
# How strongly a document's length counts against it, in percent.
LENGTH_SHARE = 50


class Plan(NamedTuple):
    """How to add up the scores of a block of queries.

    Terms with the same ``leaf`` occur in the same queries. Each of ``steps``
    adds pairs of nodes to new ones, numbered on from the leaves. Query ``i`` is
    the sum of ``parts[ends[i - 1]:ends[i]]``.
    """

    ids: np.ndarray
    terms: list[bytes]
    leaf: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    ends: np.ndarray

    @property
    def nodes(self) -> int:
        return int(self.leaf.max(initial=-1)) + 1 + sum(a.size for a, _ in self.steps)


def share_sums(member: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Steps that add pairs of nodes which at least two queries share, and what is left of ``member``.

    ``member[node, query]`` tells which nodes a query adds up. In each step every
    node looks for the node it shares most queries with; where the choice is
    mutual, the two are replaced by their sum in those queries.
    """
    steps = []
    member = member.copy()
    while True:
        busy = np.nonzero(member.sum(1) > 1)[0]
        busy = busy[np.argsort(-member[busy].sum(1), kind="stable")[:MINED_SETS]]
        if busy.size < 2:
            return steps, member
        rows = member[busy].astype(np.float32)
        common = rows @ rows.T
        np.fill_diagonal(common, 0)
        best = common.argmax(1)
        one = np.arange(busy.size)
        mutual = (best[best] == one) & (one < best) & (common[one, best] > 1)
        a, b = busy[mutual], busy[best[mutual]]
        if not a.size:
            return steps, member
        both = member[a] & member[b]
        member[a] &= ~both
        member[b] &= ~both
        member = np.concatenate([member, both])
        steps.append((a, b))


def plan_queries(ids: np.ndarray, texts: pa.Array) -> Plan:
    """The plan for one block of queries."""
    terms = find_terms(texts)
    coded = binaries(terms.data, terms.start, terms.end).dictionary_encode()
    held = np.zeros((len(coded.dictionary), ids.size), bool)
    held[coded.indices.to_numpy(), terms.doc] = True
    sets, leaf = np.unique(held, axis=0, return_inverse=True) if held.size else (held, np.zeros(0, np.int64))
    steps, member = share_sums(sets)
    query, part = np.nonzero(member.T)
    return Plan(ids, coded.dictionary.to_pylist(), leaf.ravel(), steps, part,
                np.searchsorted(query, np.arange(ids.size), side="right"))


def add_up(plan: Plan, leaves: np.ndarray) -> np.ndarray:
    """Scores (query, document) from the leaves' sums (leaf, document)."""
    sums = np.empty((plan.nodes, leaves.shape[1]), np.int64)
    at = leaves.shape[0]
    sums[:at] = leaves
    for a, b in plan.steps:
        np.add(sums[a], sums[b], out=sums[at:at + a.size])
        at += a.size
    scores = np.zeros((plan.ids.size, leaves.shape[1]), np.int64)
    for i, (start, end) in enumerate(zip(np.r_[0, plan.ends[:-1]], plan.ends, strict=True)):
        sums[plan.parts[start:end]].sum(0, out=scores[i])
    return scores


def _plans(queries: DataFrame, key: str, text: str) -> DataFrame:
    rows = queries.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"))
    blocks = -(-rows.count() // BLOCK_QUERIES) or 1

    def plan(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])
        found = plan_queries(table.column("id").to_numpy(), table.column("text").combine_chunks())
        return pa.table({"plan": pa.array([pickle.dumps(found)], pa.binary())})

    return stored(rows.groupBy(F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).applyInArrow(plan, "plan binary"),
                  "query-plans")


def _postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``id, n, terms, counts``: the number of all terms of each document, and its counts of the given terms."""
    def find(batches):
        wanted = pa.array(terms, pa.large_binary())
        for batch in slices(batches, "text", BATCH_BYTES):
            size = batch.num_rows
            found = find_terms(batch.column("text"))
            which = pc.index_in(binaries(found.data, found.start, found.end), wanted)
            hit = pc.is_valid(which).to_numpy(zero_copy_only=False)
            pairs, counts = np.unique(found.doc[hit] * len(terms) + pc.drop_null(which).to_numpy(), return_counts=True)
            ends = np.searchsorted(pairs, np.arange(size + 1) * len(terms)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.bincount(found.doc, minlength=size)),
                 pa.ListArray.from_arrays(ends, pa.array((pairs % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts))], names=["id", "n", "terms", "counts"])

    return docs.mapInArrow(find, "id bigint, n bigint, terms array<int>, counts array<bigint>")


def _best(query, key, score, most):
    """The positions of the ``most`` highest scores of each query, equal scores by smaller key."""
    order = np.lexsort((key, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(order.size) - start < most]


def _search_block(docs: DataFrame, plan: Plan, most: int) -> DataFrame:
    found = stored(_postings(docs, plan.terms), "postings")
    total, length = found.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(plan.terms), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    leaves = int(plan.leaf.max(initial=-1)) + 1
    step = max(1, MOST_SUMS // max(1, plan.nodes + plan.ids.size))

    def rank(batches):
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(plan.ids.size, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, n = part.column("id").to_numpy(), part.column("n").to_numpy()
                term = part.column("terms").flatten().to_numpy()
                counts = part.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(ids.size), part.column("terms").value_lengths().to_numpy())
                size = 100 - LENGTH_SHARE + LENGTH_SHARE * n * total // max(1, length or 0)
                gain = weights[term] * (10**9 * counts // (1000 * counts + 20 * size[doc]))
                sums = np.zeros((leaves, ids.size), np.int64)
                np.add.at(sums, (plan.leaf[term], doc), gain)
                scores = add_up(plan, sums)
                query, where = np.nonzero(scores >= least[:, None])
                if query.size:
                    best = tuple(map(np.concatenate, zip(best, (query, ids[where], scores[query, where]), strict=True)))
                    kept = _best(*best, most)
                    best = tuple(x[kept] for x in best)
                    full = np.bincount(best[0], minlength=least.size) == most
                    last = np.searchsorted(best[0], np.nonzero(full)[0], side="right") - 1
                    least[full] = best[2][last]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best[0], plan.ids[best[0]], best[1], best[2])],
                                         names=["query", "query_id", "id", "score"])

    return found.mapInArrow(rank, "query bigint, query_id bigint, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_id, rank, id, score``: the ``most`` highest-scoring documents of each query, from rank 1.

    A document scores for every distinct term that it shares with the query:
    more for rare terms, less for each further occurrence, less in long
    documents. All sums are whole numbers, so they don't depend on their order.
    Only scores above 0 count; equal scores rank by smaller key.

    Queries go in blocks of about ``BLOCK_QUERIES``, each with one pass over
    all documents; a task keeps ``most`` documents a query. Null texts and texts
    without terms are never found and find nothing. Rows that repeat count each
    for itself, also among the queries; a null key counts as the smallest.
    Other columns are ignored.
    """
    texts = docs.select(id_or_min(key).alias("id"), F.col(text).cast("string").alias("text"))
    found = None
    for number, row in enumerate(_plans(queries, query_key, query_text).toLocalIterator()):
        part = _search_block(texts, pickle.loads(row["plan"]), most).withColumn("block", F.lit(number))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score bigint")
    order = [F.desc("score"), "id"]
    # First within parts of the documents, so that no task gets the finds of all tasks for a query.
    for group in (["block", "query", F.pmod(F.xxhash64("id"), F.lit(32))], ["block", "query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
            F.col("rank") <= most)
    return found.select(null_if_min("query_id").alias("query_id"), F.col("rank").cast("int").alias("rank"),
                        null_if_min("id").alias("id"), "score")
