"""Approximate nearest neighbours by inner product over sharded, robustly pruned proximity graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.staging import staged

#: Distinct vectors in a shard, on average, and queries that a task searches together.
SHARD_ROWS = 4096
QUERY_ROWS = 1024


def _beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy best-first search for many queries at once: their ``width`` nearest found points and distances, nearest first.

    Distances leave out the query's own norm, which doesn't change their order. Missing places hold -1 and infinity.
    """
    rows = np.arange(len(queries))
    norms = np.einsum("nd,nd->n", points, points)
    beam = np.full((len(queries), width), -1, dtype=np.int32)
    far = np.full((len(queries), width), np.inf, dtype=np.float32)
    done = np.ones((len(queries), width), dtype=bool)
    seen = np.zeros((len(queries), len(points)), dtype=bool)
    beam[:, 0], far[:, 0], done[:, 0] = entry, norms[entry] - 2 * queries @ points[entry], False
    seen[:, entry] = True
    while len(rows := rows[~done[rows].all(axis=1)]):
        best = done[rows].argmin(axis=1)
        done[rows, best] = True
        near = graph[beam[rows, best]]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        # searches that meet no new point, or none nearer than the last one they hold, keep their points as they are
        led = fresh.any(axis=1)
        on, near, fresh = rows[led], near[led], fresh[led]
        away = norms[near] - 2 * np.matmul(points.take(near, axis=0), queries[on][:, :, None])[:, :, 0]
        away = np.where(fresh, away, np.inf).astype(np.float32)
        led = (away < far[on, -1:]).any(axis=1)
        on, near, fresh, away = on[led], near[led], fresh[led], away[led]
        all_far = np.concatenate([far[on], away], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :width]
        far[on] = np.take_along_axis(all_far, order, axis=1)
        beam[on] = np.take_along_axis(np.concatenate([beam[on], near], axis=1), order, axis=1)
        done[on] = np.take_along_axis(np.concatenate([done[on], ~fresh], axis=1), order, axis=1)
    beam[np.isinf(far)] = -1
    return beam, far


def _robust_prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """For each point of ``own`` up to ``degree`` neighbours that are near it but not near each other.

    The nearest candidate is kept; it removes all others to which it is ``relax`` times nearer than the point is. Repeats and -1 among
    the candidates are ignored. Free places hold the point itself.
    """
    out = np.repeat(own[:, None], degree, axis=1)
    # points with equally many candidates are handled together, so that few free places among them are compared
    held = (candidates >= 0).sum(axis=1)
    order = np.argsort(held, kind="stable")
    for first in range(0, len(own), 128):
        part = order[first : first + 128]
        at = np.sort(candidates[part], axis=1)[:, -max(1, held[part[-1]]) :]
        valid = (at >= 0) & (at != own[part, None])
        valid[:, 1:] &= at[:, 1:] != at[:, :-1]
        vectors = points.take(at, axis=0)
        norms = np.einsum("bcd,bcd->bc", vectors, vectors)
        products = np.matmul(vectors, vectors.transpose(0, 2, 1))
        away = np.einsum("bcd,bcd->bc", delta := vectors - points[own[part]][:, None, :], delta)
        rows = np.arange(len(at))
        for place in range(degree):
            left = np.where(valid, away, np.inf)
            best = left.argmin(axis=1)
            found = np.isfinite(left[rows, best])
            if not found.any():
                break
            out[part[found], place] = at[rows, best][found]
            between = norms[rows, best][:, None] + norms - 2 * products[rows, best]
            valid &= relax * relax * between > away
            valid[rows, best] = False
    return out


def build_graph(points: np.ndarray, *, degree: int = 32, width: int = 64, relax: float = 1.2) -> tuple[np.ndarray, int]:
    """A directed graph whose greedy searches lead to near points, and the point where they begin.

    Starts from random edges. Searches for each point propose its neighbours, pruning keeps diverse
    ones, and every new edge is offered in the other direction as well.
    """
    random = np.random.default_rng(len(points))
    entry = int(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)))
    graph = random.integers(0, len(points), (len(points), degree), dtype=np.int32)
    for own in np.array_split(random.permutation(len(points)).astype(np.int32), max(1, len(points) // 512)):
        found, _ = _beam_search(points, graph, entry, points[own], width)
        graph[own] = _robust_prune(points, own, np.concatenate([found, graph[own]], axis=1), degree, relax)
        to, back = graph[own].ravel(), np.repeat(own, degree)
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        ends, start, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(start, counts)
        # an end that gains more edges than it can hold looks at the first ones of this batch
        offered = np.full((len(ends), degree), -1, dtype=np.int32)
        fits = place < degree
        offered[np.repeat(np.arange(len(ends)), counts)[fits], place[fits]] = back[fits]
        graph[ends] = _robust_prune(points, ends, np.concatenate([graph[ends], offered], axis=1), degree, relax)
    return graph, entry


def _index_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """One row: the shard's vectors, the ids that have each of them, and its graph. Longer vectors than others get
    no advantage in the graph: one more dimension makes all norms equal, so that nearness is the inner product."""
    vectors = np.stack(shard["embedding"].to_numpy()).astype(np.float32)
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    scale = np.sqrt(squares.max())
    extra = np.sqrt(np.maximum(squares.max() - squares, 0))
    points = (np.concatenate([vectors, extra[:, None]], axis=1) / scale).astype(np.float32)
    graph, entry = build_graph(points)
    return pd.DataFrame(
        {
            "shard": [int(shard["shard"].iloc[0])],
            "ids": [shard["ids"].tolist()],
            "vectors": [vectors.tobytes()],
            "points": [points.tobytes()],
            "graph": [graph.tobytes()],
            "entry": [entry],
        }
    )


def _searcher(k: int, width: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                size = len(row.ids)
                vectors = np.frombuffer(row.vectors, dtype=np.float32).reshape(size, -1)
                points = np.frombuffer(row.points, dtype=np.float32).reshape(size, -1)
                graph = np.frombuffer(row.graph, dtype=np.int32).reshape(size, -1)
                queries = np.stack([q["embedding"] for q in row.queries]).astype(np.float32)
                norm = np.maximum(np.linalg.norm(queries.astype(np.float64), axis=1), 1e-300)[:, None]
                aimed = np.concatenate([queries / norm, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
                found, _ = _beam_search(points, graph, row.entry, aimed, width)
                out = []
                for query, own, hits in zip(row.queries, queries.astype(np.float64), found):
                    hits = hits[hits >= 0]
                    scores = (vectors[hits].astype(np.float64) * own).sum(axis=1)
                    named = [(-s, i) for s, h in zip(scores, hits) for i in row.ids[h] if i != query["vec_id"]]
                    out += [(query["vec_id"], i, -s) for s, i in sorted(named)[:k]]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, width: int = 96) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, as far as found.

    Both need ``vec_id`` (long) and ``embedding`` (array of float, all of one length). Equal vectors are indexed once and keep
    their ``k + 1`` smallest ids, which is as many as a result can name. Distinct vectors are hashed to shards of bounded size, each
    shard gets its own graph, and blocks of queries search every shard. A larger beam ``width`` finds more of the true neighbours.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision; ties go to the
    smaller id. A query never finds its own id. Vectors that are null or all zero, or hold a null or non-finite number, take no
    part; without any others the result is empty.
    """
    sound = "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(sound).distinct()
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = staged(
        rows.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct-vectors",
    )
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    index = staged(
        distinct.withColumn("shard", F.expr(f"pmod(xxhash64(embedding), {shards})"))
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInPandas(_index_shard, "shard long, ids array<array<long>>, vectors binary, points binary, graph binary, entry int"),
        "neighbour-graphs",
    )
    asked = staged(
        queries.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(sound).distinct(), "queries"
    )
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    spread = (
        asked.groupBy(F.expr(f"pmod(xxhash64(vec_id), {blocks})").alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    )
    found = (
        spread.join(index, "shard")
        .repartition(shards * blocks, "shard", "block")
        .drop("block", "shard")
        .mapInPandas(_searcher(k, width), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
