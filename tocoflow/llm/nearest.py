"""Approximate nearest neighbours by inner product, over balanced posting lists."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoflow.llm.shared import materialize, small_side

#: Vectors that the centroids are fitted on, at most about.
FIT_VECTORS = 20_000

#: Vectors for each centroid, and centroids at most.
LIST_SIZE, MAX_LISTS = 400, 2_048

#: A vector also joins further lists if their centroids are at most so much farther than its nearest.
BOUNDARY_RATIO, COPIES = 1.03, 3

#: A query reads every list whose centroid is at most so much farther than its nearest.
SEARCH_RATIO = 1.2

#: Centroids closer than this share of their length count as one.
SAME_CENTROID = 1e-6

#: Lists that a query reads first, and at least; their best vectors set the score that those of its other lists must reach.
FIRST_LISTS = 8

#: Centroids that each centroid is linked to in the search graph.
GRAPH_LINKS = 16

#: Queries that one comparison takes at most, about.
BLOCK_ROWS = 4_096

#: Neighbouring lists stand on a shelf, which holds so many vectors at most, or about this part of all. A query
#: is sent once to each shelf, not to each of the hundreds of lists that it may read.
SHELF_ROWS, SHELF_SHARE = 65_536, 1 / 16

#: Vectors that are measured against the centroids at a time.
LISTED_VECTORS = 512


class CentroidGraph:
    """Centroids with links to their neighbours, searched from near to far."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: Vectors whose nearest centroid is this one, once they are counted.
        self.sizes = np.zeros(len(centroids), np.int64)
        #: The shelf of each list, once they are filled.
        self.shelf = np.zeros(len(centroids), np.int32)
        apart = self.distances(centroids)
        np.fill_diagonal(apart, np.inf)
        near = np.argsort(apart, axis=1)[:, :GRAPH_LINKS]
        links = [set(map(int, row)) for row in near] if len(centroids) > 1 else [set()]
        for i, own in enumerate(near if len(centroids) > 1 else []):
            for j in own:
                links[int(j)].add(i)
        # a ring keeps every centroid reachable
        self.links = [np.array(sorted((own | {(i + 1) % len(links)}) - {i}), int) for i, own in enumerate(links)]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        squares = (vectors ** 2).sum(1)[:, None] + (self.centroids ** 2).sum(1)[None] - 2 * vectors @ self.centroids.T
        return np.sqrt(np.maximum(squares, 0))

    def fill_shelves(self, rows: np.ndarray) -> None:
        """Puts neighbouring lists, which hold ``rows`` vectors each, on common shelves; a longer list has its own."""
        room = min(SHELF_ROWS, max(BLOCK_ROWS, int(rows.sum() * SHELF_SHARE)))
        open_, shelf = np.arange(len(rows)), 0
        while len(open_):
            near = open_[np.argsort(((self.centroids[open_] - self.centroids[open_[0]]) ** 2).sum(1), kind="stable")]
            taken = near[:max(1, np.searchsorted(np.cumsum(rows[near]), room, "right"))]
            self.shelf[taken] = shelf
            open_, shelf = np.setdiff1d(open_, taken), shelf + 1

    def search(self, query: np.ndarray, ratio: float, vectors: int) -> list[int]:
        """Centroids within ``ratio`` times the nearest distance, nearest first, followed along the links.

        There are at least FIRST_LISTS, and as many as it takes to hold ``vectors`` vectors, or all.
        """
        def distance(at: np.ndarray) -> np.ndarray:
            return np.sqrt(((self.centroids[at] - query) ** 2).sum(1))

        seen = np.zeros(len(self.centroids), bool)
        seen[0] = True
        start = float(distance(np.array([0]))[0])
        best, waiting, found = start, [(start, 0)], []
        spare, held = GRAPH_LINKS, 0
        while waiting:
            far, i = heapq.heappop(waiting)
            if far > best * ratio and held >= vectors:
                spare -= 1
                if spare < 0:
                    break
            found.append((far, i))
            held += self.sizes[i]
            new = self.links[i][~seen[self.links[i]]]
            seen[new] = True
            for d, j in zip(distance(new).tolist(), new.tolist()):
                best = min(best, d)
                heapq.heappush(waiting, (d, j))
        found.sort()
        enough = np.searchsorted(np.cumsum([self.sizes[i] for _, i in found]), vectors) + 1
        reach = sum(far <= best * ratio for far, _ in found)
        return [i for _, i in found[:max(reach, enough, FIRST_LISTS)]]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids; each round, an empty or small list moves next to the fullest one."""
    random = np.random.Generator(np.random.PCG64(3))
    lists = max(1, min(lists, len(sample)))
    centroids = sample[random.choice(len(sample), lists, replace=False)].copy()
    for _ in range(rounds):
        squares = (centroids ** 2).sum(1)[None] - 2 * sample @ centroids.T
        own = squares.argmin(1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        full = np.argsort(-sizes)
        for small, large in zip(np.flatnonzero(sizes * 8 < len(sample) / lists), full):
            members = np.flatnonzero(own == large)
            if sizes[large] * lists > 2 * len(sample):
                centroids[small] = sample[members[random.integers(len(members))]]
    # equal vectors must not be split over centroids that differ by rounding only
    squares = (centroids ** 2).sum(1)
    kept: list[int] = []
    for i in range(lists):
        apart = ((centroids[kept] - centroids[i]) ** 2).sum(1)
        if not (apart <= SAME_CENTROID ** 2 * squares[i]).any():
            kept.append(i)
    return centroids[kept]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with doubles; vectors that are null, zero or hold null, NaN or infinity are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")))


def _posted(graph: CentroidGraph, rows: np.ndarray) -> dict[str, list]:
    """The lists that each vector joins, nearest first."""
    far = graph.distances(rows)
    near = np.argsort(far, axis=1)[:, :COPIES]
    return {"lists": [[j for j in own if d[j] <= d[own[0]] * BOUNDARY_RATIO] for own, d in zip(near.tolist(), far)]}


def _asked(graph: CentroidGraph, rows: np.ndarray, least: int) -> dict[str, list]:
    """The shelves with the nearest FIRST_LISTS lists of each query, and those with the others that it reads.

    The lists that a query reads hold ``least`` vectors or all there are.
    """
    out: dict[str, list] = {"first": [], "further": []}
    for row in rows:
        shelves = graph.shelf[graph.search(row, SEARCH_RATIO, least)]
        first = np.unique(shelves[:FIRST_LISTS])
        out["first"].append(first.tolist())
        out["further"].append(np.setdiff1d(shelves, first).tolist())
    return out


def _placed(vectors: DataFrame, place: Callable[[np.ndarray], dict[str, list]], columns: list[str]) -> DataFrame:
    """Adds the columns of numbers that ``place`` finds for a block of vectors; each vector stays one row."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), LISTED_VECTORS):
                part = frame.iloc[first:first + LISTED_VECTORS]
                yield part.assign(**place(np.stack(part["embedding"].to_numpy())))

    return vectors.mapInPandas(run, ", ".join(["vec_id long, embedding array<double>", *(f"{c} array<int>" for c in columns)]))


def _nearest_in_block(top: int):
    """Compares queries with vectors: the ``top`` best of each query among those that reach its floor."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(vectors):
            q, v = np.stack(queries["embedding"].to_numpy()), np.stack(vectors["embedding"].to_numpy())
            q_id, v_id = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            # rows may share an id, which counts once
            most = top * int(np.unique(v_id, return_counts=True)[1].max())
            floor = queries["floor"].to_numpy(np.float64, na_value=-np.inf)
            # near ties are scored again, in an order of adding that is the same for all
            slack = lambda score: 1e-9 * np.maximum(1.0, np.abs(score))
            least = np.where(np.isfinite(floor), floor - slack(floor), -np.inf)
            for first in range(0, len(q), 64):
                rough = q[first:first + 64] @ v.T
                rough[q_id[first:first + 64, None] == v_id[None]] = -np.inf
                reach = (rough >= least[first:first + 64, None]) & (rough > -np.inf)
                for i in np.flatnonzero(reach.any(axis=1)):
                    near = np.flatnonzero(reach[i])
                    if len(near) > most:
                        own = rough[i, near]
                        last = np.partition(own, -most)[-most]
                        near = near[own >= last - slack(last)]
                    score = (v[near] * q[first + i]).sum(axis=1)
                    best = np.lexsort((v_id[near], -score))
                    if most > top:
                        best = best[np.sort(np.unique(v_id[near][best], return_index=True)[1])]
                    best = best[:top]
                    found.append((np.full(len(best), q_id[first + i]), v_id[near][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def _search_shelves(asked: DataFrame, posted: DataFrame, top: int) -> DataFrame:
    """(query_id, vec_id, score): the best of every shelf that a query reads; full shelves are compared in blocks."""
    def parts(rows: DataFrame, own: str, most: int) -> DataFrame:
        return rows.groupBy("shelf").agg(F.ceil(F.count("*") / most).cast("int").alias(f"{own}_parts"))

    # one row per shelf
    sizes = small_side(parts(posted, "v", SHELF_ROWS).join(parts(asked, "q", BLOCK_ROWS), "shelf"))

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")).cast("int")
        return (rows.join(sizes, "shelf").withColumn(own, part)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)))
                .drop("v_parts", "q_parts"))

    keys = ["shelf", "v", "q"]
    found = placed(asked, "q", "v").groupBy(*keys).cogroup(placed(posted, "v", "q").groupBy(*keys)).applyInPandas(
        _nearest_in_block(top), "query_id long, vec_id long, score double")
    # a vector may be on several shelves
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``top`` vectors of largest inner product.

    ``vectors`` has (vec_id, embedding); ``is_query`` picks the queries among them. A
    query never finds itself. Ties go to the smaller vec_id; scores are in double
    precision on the original vectors. Unusable vectors take no part.

    Centroids are fitted on a bounded sample; every vector is then put on the list
    of its nearest centroid and, near a boundary, on up to two more. A query walks
    a graph of the centroids and reads all lists in reach: many where the data has
    no clusters, few where it has, but enough to find ``top`` vectors if there are
    so many. Lists are read by the shelf. The shelves of the nearest FIRST_LISTS come first; the
    others then return only vectors that score at least as high as the ``top``-th found there.
    """
    spark = vectors.sparkSession
    usable = materialize(usable_vectors(vectors), "vectors")
    n = usable.count()
    share = min(1.0, FIT_VECTORS / max(n, 1))
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).toPandas()
    if sample.empty:
        sample = usable.limit(1).toPandas()
    points = np.stack(sample.sort_values("vec_id")["embedding"].to_numpy()) if len(sample) else np.zeros((1, 1))
    graph = CentroidGraph(fit_centroids(points, min(MAX_LISTS, n // LIST_SIZE + 1)))
    built = spark.sparkContext.broadcast(graph)
    listed = materialize(_placed(usable, lambda rows: _posted(built.value, rows), ["lists"]), "posting-lists")
    held = np.zeros(len(graph.sizes), np.int64)
    # one row per list
    for own, nearest, size in listed.select(F.posexplode("lists").alias("place", "list")).groupBy("list").agg(
            F.count_if(F.col("place") == 0), F.count("*")).collect():
        graph.sizes[own], held[own] = nearest, size
    graph.fill_shelves(held)
    filled = spark.sparkContext.broadcast(graph)
    shelves = F.array(*[F.lit(int(i)) for i in graph.shelf])
    posted = listed.select("vec_id", "embedding", F.explode(F.array_distinct(
        F.transform("lists", lambda i: F.get(shelves, i)))).alias("shelf"))
    # a query may be among the vectors it meets
    asked = materialize(_placed(usable.where(is_query), lambda rows: _asked(filled.value, rows, top + 1), ["first", "further"]),
                        "queries")

    def sent(column: str) -> DataFrame:
        return asked.select("vec_id", "embedding", F.explode(column).alias("shelf"))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(order)
    near = materialize(_search_shelves(sent("first").withColumn("floor", F.lit(None).cast("double")), posted, top)
                       .withColumn("rank", rank).where(F.col("rank") <= top), "nearest-lists")
    floors = near.where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    further = _search_shelves(sent("further").join(floors, "vec_id", "left"), posted, top)
    return (near.drop("rank").unionByName(further).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
