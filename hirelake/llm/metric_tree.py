"""Exact search for the vectors with the largest inner products, in M-trees.

An M-tree keeps vectors in pages.  An entry of an inner page is a routing vector with
its covering radius, which reaches every vector below it, and the page below.  An
entry of a leaf is a stored vector.  Every entry also keeps its distance from the
routing vector of its own page, its parent.

Queries open the most promising page first.  Moving from a vector p by a distance d
changes the inner product with q by at most |q| * d.  So the parent's product, known
from the page above, and the stored distances bound what an entry can reach before
anything is calculated for it, and a product with a routing vector bounds everything
within its radius.  The search ends when no page left can beat the worst answer.

On the cluster a bounded number of routing vectors deals the vectors to branches, and
a branch with many vectors is cut into several trees, so no tree outgrows a task.  A
query first searches the tree it lies in itself, and then only the trees whose branch
can still beat its worst answer so far.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.common import read, written
from hirelake.llm.jaccard_join import whole_groups
from hirelake.llm.vectors import finite, in_steps, matrix

#: Vectors of a leaf, and entries of an inner page at most.
PAGE, FANOUT = 256, 32
#: Vectors of a tree, about; branches at most; queries that one task takes to a tree, about.
TREE, BRANCHES, VISITS = 8192, 256, 1 << 16
#: Queries that go through a tree together.
TOGETHER = 256

#: The 20 best for every twentieth vector, for vectors of one length.
LARGEST_INNER_PRODUCTS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
SELECT q.vec_id AS query_id, row_number() OVER best AS rank, v.vec_id,
       list_inner_product(q.steps, v.steps)::BIGINT AS score
FROM v q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
WINDOW best AS (PARTITION BY q.vec_id ORDER BY list_inner_product(q.steps, v.steps) DESC, v.vec_id)
QUALIFY rank <= 20
"""


@dataclass
class Page:
    """Entries of one page: vectors, covering radii, distances from the parent, and page numbers or ids."""

    leaf: bool
    objects: np.ndarray
    reach: np.ndarray
    apart: np.ndarray
    below: np.ndarray


def _apart(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - centre.astype(np.float64)) ** 2).sum(1))


def grow(rows: np.ndarray, ids: np.ndarray) -> list[Page]:
    """The pages of a tree over ``rows``; the first is the top."""
    pages: list[Page] = []
    draw = np.random.default_rng(0)

    def add(members: np.ndarray, centre: np.ndarray, apart: np.ndarray) -> int:
        number = len(pages)
        pages.append(None)
        if len(members) <= PAGE or not apart.any():
            pages[number] = Page(True, rows[members], np.zeros(len(members)), apart, ids[members])
            return number
        # The parent and the vector farthest from it differ, so every page below is smaller.
        chosen = draw.choice(len(members), min(FANOUT, 2 * len(members) // PAGE + 2) - 2, replace=False)
        routing = np.concatenate([centre[None], rows[members[[apart.argmax(), *chosen]]]])
        every = np.stack([_apart(rows[members], vector) for vector in routing])
        nearest = every.argmin(0)
        entries = []
        for i in np.unique(nearest):
            own = nearest == i
            entries.append((i, every[i, own].max(), add(members[own], routing[i], every[i, own])))
        used, reach, below = map(np.array, zip(*entries))
        pages[number] = Page(False, routing[used], reach, _apart(routing[used], centre), below)
        return number

    if len(rows):
        add(np.arange(len(rows)), rows[0], _apart(rows, rows[0]))
    return pages


def search(pages: list[Page], queries: np.ndarray, own_ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """(number of the query, id, inner product) of the ``k`` best vectors for each query.

    Vectors with the query's own id, or with less than its ``least``, are no answers.
    The queries go through the tree together: the page opened next is the one that
    promises most to any of them, and it is read for those that it can still help.
    Products are whole numbers, so half a unit of slack makes up for rounded distances."""
    who, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype)
    least, length = least.copy(), np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    # (-best bound, page, each query's bound, each query's product with the page's parent)
    waiting = [(-np.inf, 0, np.full(len(queries), np.inf), None)] if pages else []
    while waiting:
        _, number, bound, parent = heapq.heappop(waiting)
        asks = np.flatnonzero(bound >= least)
        if not len(asks):
            continue
        page, far = pages[number], length[asks]
        objects, reach, below = page.objects, page.reach, page.below
        if parent is not None:
            hopeful = (parent[asks] + np.outer(page.apart + reach, far) + 0.5 >= least[asks]).any(1)
            objects, reach, below = objects[hopeful], reach[hopeful], below[hopeful]
        products = objects @ queries[asks].T
        if not page.leaf:
            bounds = np.full((len(below), len(queries)), -np.inf)
            bounds[:, asks] = products + np.outer(reach, far) + 0.5
            whole = np.zeros(bounds.shape, products.dtype)
            whole[:, asks] = products
            for i in np.flatnonzero((bounds >= least).any(1)):
                heapq.heappush(waiting, (-bounds[i].max(), int(below[i]), bounds[i], whole[i]))
            continue
        entry, ask = np.nonzero((products >= least[asks]) & (below[:, None] != own_ids[asks]))
        if len(entry):
            who, ids, scores = np.r_[who, asks[ask]], np.r_[ids, below[entry]], np.r_[scores, products[entry, ask]]
            best = np.lexsort((ids, -scores, who))
            who, ids, scores = who[best], ids[best], scores[best]
            first = np.searchsorted(who, np.arange(len(queries) + 1))
            within = np.arange(len(who)) - first[who] < k
            full = np.flatnonzero(np.diff(first) >= k)
            least[full] = np.maximum(least[full], scores[first[full] + k - 1])
            who, ids, scores = who[within], ids[within], scores[within]
    return who, ids, scores


@dataclass
class _Form:
    """How vectors are stored and multiplied: components, and types that hold them and their products exactly."""

    width: int
    largest: int

    def __post_init__(self):
        if self.width * self.largest ** 2 >= 1 << 63:
            raise ValueError("inner products of these vectors exceed a long")
        self.stored = np.min_scalar_type(-self.largest - 1)
        self.worked = np.float64 if self.width * self.largest ** 2 < 1 << 52 else np.int64

    def rows(self, raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, self.stored).reshape(-1, self.width).astype(self.worked)


_PAGES = "tree long, page int, leaf boolean, objects binary, reach binary, apart binary, below binary"


def _stored_pages(points: DataFrame, form: _Form) -> DataFrame:
    """The pages of all trees from (tree, id, vector)."""

    def run(batches):
        for table in whole_groups(batches, 1):
            tree, vectors = table.column(0).to_numpy(), b"".join(table.column(2).to_pylist())
            rows, ids = form.rows(vectors), table.column(1).to_numpy()
            cuts = np.r_[0, np.flatnonzero(tree[1:] != tree[:-1]) + 1, len(tree)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                pages = grow(rows[a:b], ids[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree[a]] * len(pages)), pa.array(range(len(pages)), pa.int32()), pa.array([p.leaf for p in pages]),
                     pa.array([p.objects.astype(form.stored).tobytes() for p in pages]), pa.array([p.reach.tobytes() for p in pages]),
                     pa.array([p.apart.tobytes() for p in pages]), pa.array([p.below.astype(np.int64).tobytes() for p in pages])],
                    names=["tree", "page", "leaf", "objects", "reach", "apart", "below"])

    return (points.select("tree", "id", "vector").repartition("tree").sortWithinPartitions("tree", "id").mapInArrow(run, _PAGES))


def _answers(pages: DataFrame, asked: DataFrame, slices: int, form: _Form, k: int) -> DataFrame:
    """(row, query_id, vec_id, score): what each query of ``asked`` (tree, row, id, vector, least) finds in its tree.

    Pages come before queries in a task, which keeps one tree at a time."""
    both = (pages.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
            .unionByName(asked.withColumnRenamed("vector", "objects").withColumn("slice", F.pmod("row", F.lit(slices)).cast("int")),
                         allowMissingColumns=True))
    columns = ["tree", "slice", "page", "leaf", "objects", "reach", "apart", "below", "row", "id", "least"]

    def answer(tree, asked):
        rows, own, vectors, least = zip(*asked)
        rows, own = np.array(rows), np.array(own)
        who, ids, scores = search(tree, np.concatenate(vectors), own, k, np.array([-np.inf if x is None else x for x in least]))
        return pa.RecordBatch.from_arrays([*map(pa.array, (rows[who], own[who], ids, scores.astype(np.int64)))],
                                          names=["row", "query_id", "vec_id", "score"])

    def run(batches):
        key, tree, waiting = None, [], []
        for batch in batches:
            for number, part, page, leaf, objects, reach, apart, below, row, id_, least in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and ((number, part) != key or len(waiting) == TOGETHER):
                    yield answer(tree, waiting)
                    waiting = []
                if (number, part) != key:
                    key, tree = (number, part), []
                vectors = form.rows(objects)
                if page is None:
                    waiting.append((row, id_, vectors, least))
                else:
                    tree.append(Page(leaf, vectors, *(np.frombuffer(x) for x in (reach, apart)), np.frombuffer(below, np.int64)))
        if waiting:
            yield answer(tree, waiting)

    return (both.select(*columns).repartition("tree", "slice").sortWithinPartitions("tree", "slice", F.col("page").asc_nulls_last())
            .mapInArrow(run, "row long, query_id long, vec_id long, score long"))


def largest_products(vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner products for every row whose id is divisible by ``every``.

    Components become floor(scale * x).  Returns query_id, rank (from 1), vec_id and
    score; equal scores go to the smaller id.  Rows with a null id, a null vector or
    null or non-finite components take no part.  A shorter vector counts as filled up
    with zeros.  Rows with the query's own id are no answers to it; a repeated query
    row is answered again.
    """
    rows = written(vectors.filter(F.col(id_col).isNotNull() & finite(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), in_steps(vector_col, scale).alias("vector"),
        F.monotonically_increasing_id().alias("row")), "vectors-in-steps")
    query = F.col("id") % every == 0
    size = F.array_max(F.transform("vector", lambda x: F.abs(x)))
    n, queries, width, largest = rows.agg(F.count("*"), F.count_if(query), F.max(F.size("vector")), F.max(size)).first()
    form = _Form(width or 1, largest or 0)

    # Of equal vectors, only those with the smallest ids can be answers.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id")) <= k + 1
    points = rows.withColumn("first", first).filter("first").select("id", "vector", "row", F.lit(False).alias("asks"))
    points = points.unionByName(rows.filter(query).select("id", "vector", "row", F.lit(True).alias("asks")))
    branches = min(BRANCHES, -(-n // TREE))
    routing = rows.orderBy(F.xxhash64("id", "vector"), "row").limit(branches).select("vector").toArrow()
    routing = matrix(routing.column(0).combine_chunks(), form.width).astype(np.float64)

    def place(batches):
        for batch in batches:
            whole = matrix(batch.column(1), form.width)
            apart = np.stack([_apart(whole, vector) for vector in routing], 1)
            branch = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array([row.tobytes() for row in whole.astype(form.stored)]),
                 pa.array(branch, pa.int32()), pa.array(apart[np.arange(len(branch)), branch])],
                names=["id", "row", "asks", "vector", "branch", "apart"])

    placed = written(points.mapInArrow(place, "id long, row long, asks boolean, vector binary, branch int, apart double"), "branches")
    sizes = {b: (m, reach) for b, m, reach in placed.groupBy("branch").agg(F.count("*"), F.max("apart")).collect()}
    parts = np.array([-(-sizes.get(b, (0, 0.0))[0] // TREE) for b in range(branches)], np.int64)
    reach = np.array([sizes.get(b, (0, 0.0))[1] for b in range(branches)])
    begin = np.r_[0, np.cumsum(parts)]
    pick = lambda values: F.element_at(F.array(F.lit(0), *map(F.lit, values.tolist())), F.col("branch") + 2)
    placed = placed.withColumn("tree", pick(begin[:-1]) + F.pmod(F.xxhash64("row"), pick(parts)))
    pages = written(_stored_pages(placed.filter("not asks"), form), "tree-pages")
    slices = max(1, -(-queries // VISITS))

    asked = placed.filter("asks").select("tree", "row", "id", "vector")
    near = written(_answers(pages, asked.withColumn("least", F.lit(None).cast("long")), slices, form, k), "near-answers")
    worst = near.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))

    def send(batches):
        for batch in batches:
            vectors = np.stack([form.rows(v)[0] for v in batch.column(3).to_pylist()]) if batch.num_rows else np.zeros((0, form.width))
            least = np.array([-np.inf if x is None else x for x in batch.column(4).to_pylist()])
            length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
            home = batch.column(0).to_numpy()
            for branch in range(branches):
                hopeful = vectors @ routing[branch] + length * reach[branch] + 0.5 >= least
                for tree in range(begin[branch], begin[branch + 1]):
                    some = batch.take(pa.array(np.flatnonzero(hopeful & (home != tree))))
                    yield pa.RecordBatch.from_arrays([pa.array([tree] * some.num_rows, pa.int64()), *some.columns[1:]],
                                                     names=["tree", "row", "id", "vector", "least"])

    further = asked.join(worst, "row", "left").select("tree", "row", "id", "vector", "least").mapInArrow(
        send, "tree long, row long, id long, vector binary, least long")
    found = near.unionByName(_answers(pages, further, slices, form, k))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products for every twentieth stored vector, against all others."""
    return largest_products(read(spark, folder, "embeddings"))
