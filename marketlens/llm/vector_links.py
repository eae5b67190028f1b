"""Links between near-duplicate vectors by search in a pruned proximity graph.

Vectors are assigned to several nearest cluster centres, which gives overlapping shards.
In each shard every vector is joined to near ones in different directions (robust pruning),
and a vector's edges from all its shards are united. Then every vector is searched in the
shards of its nearest centre: greedily from the medoid towards it, and from there over all
edges between vectors that are near enough. Found pairs are verified in double precision.
A sample of searches is compared with an exhaustive one, and the overlap is doubled until
they find enough.

A shard with more vectors than a task should hold is split; searches then visit all parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.store import stored

SIMILAR = 0.9
LEAST_RECALL = 0.98
OVERLAP = 4
#: Vectors for each candidate for a cluster centre, and the least and greatest number of candidates.
#: Shards keep their size when the table grows, up to millions of vectors in a thousand parts.
PER_CENTRE, CENTRES, MOST_CENTRES = 50, 128, 65_536
#: Greatest size of all candidates; of candidates closer than APART only one is used.
CENTRE_BYTES, APART = 32 << 20, 0.7
PART_ROWS = 2_000
EDGES, BEAM, SPREAD = 24, 24, 1.2
AUDITED = 256


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """Link vectors whose cosine is at least ``similar``, and group them by links.

    Returns for every row its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether that is the
    row itself). Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing, and neither do vectors of different lengths. Equal vectors are
    searched once. Rows without an id are counted as links only if an equal vector has one.
    Other columns are ignored.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    real = F.coalesce(finite & F.exists(vector_column, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(real, F.col(vector_column).cast("array<double>")).alias("vector"))
    classes = stored(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    searched = classes.where("first_id IS NOT NULL").withColumnRenamed("first_id", "id")
    number, size = searched.agg(F.count("*"), F.max(F.size("vector"))).first()
    centres = _centres(searched, number, size or 1)
    overlap = OVERLAP
    while True:
        found = _search(searched, centres, overlap, similar)
        if _recall(searched, number, found, similar) >= LEAST_RECALL or overlap >= max(map(len, centres.values()), default=0):
            break
        overlap *= 2
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "root"))
    component = F.coalesce("component", "first_id", "id")
    return (
        rows.join(classes, "vector", "left")
        .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors as rows; all have one length."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().reshape(len(column), -1)
    return _unit(rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    # Scaling first keeps squares of very large or small numbers finite.
    rows = rows / np.abs(rows).max(-1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=-1, keepdims=True)


def _picked(vectors: DataFrame, salt: str, most: int, number: int) -> pa.Table:
    """About ``most`` of ``number`` vectors, by a hash of the id, so that partitions do not matter."""
    share = (F.shiftright(F.xxhash64("id", F.lit(salt)), 32).cast("double") + 2.0**31) / 2.0**32
    return vectors.where(share * number < most).select("id", "vector").toArrow().sort_by("id")


def _centres(vectors: DataFrame, number: int, size: int) -> dict[int, np.ndarray]:
    """Cluster centres for each length of vectors, from a sample of bounded size."""
    most = min(max(CENTRES, number // PER_CENTRE), MOST_CENTRES, max(CENTRES, CENTRE_BYTES // (4 * size)))
    by_length: dict[int, list[np.ndarray]] = {}
    for vector in _picked(vectors, "centre", most, number).column("vector"):
        by_length.setdefault(len(vector), []).append(_unit(vector.values.to_numpy()).astype(np.float32))
    return {length: _far_apart(np.array(rows)) for length, rows in by_length.items()}


def _far_apart(rows: np.ndarray) -> np.ndarray:
    """The rows, in order, that are not close to a row kept before them."""
    kept = np.empty_like(rows)
    number = 0
    for first in range(0, len(rows), 256):
        block = rows[first : first + 256]
        if number:
            block = block[(block @ kept[:number].T).max(1) < APART]
        before = number
        for row in block:
            if number == before or (kept[before:number] @ row).max() < APART:
                kept[number] = row
                number += 1
    return kept[:number]


def _search(vectors: DataFrame, centres: dict[int, np.ndarray], overlap: int, similar: float) -> DataFrame:
    """For every vector and every part it was searched in: the number of links and the smallest id reached.

    Members of a part that were linked to have a row of their own, with no links.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == length))
                known = shared.value.get(length, np.zeros((1, length), np.float32))
                for first in range(0, len(same), 128):
                    rows = same.slice(first, 128)
                    near = _matrix(rows.column("vector")).astype(np.float32) @ known.T
                    order = np.argsort(-near, axis=1, kind="stable")[:, :overlap] if len(known) <= 4 * overlap else _nearest(near, overlap)
                    shards = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * order.shape[1], (order + (length << 32)).ravel())
                    yield pa.record_batch([*rows.columns, shards], [*rows.schema.names, "shards"])

    assigned = stored(vectors.mapInArrow(assign, "vector array<double>, id long, copies long, shards array<long>"), "assigned")
    members = assigned.select("id", "vector", "copies", F.explode("shards").alias("shard"))
    parts = members.groupBy("shard").count().select("shard", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    part = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col("parts")).cast("int")
    members = members.join(parts, "shard").withColumn("part", part("member"))
    edges = members.select("shard", "part", "id", "vector").groupBy("shard", "part").applyInArrow(_pruned_edges, "id long, edges array<long>")
    united = edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(name)
    fields = ["shard", "part", "chunk", "id", "vector", "copies", "edges"]
    graph = members.join(united, "id").select("shard", "part", every("chunk"), "id", "vector", "copies", "edges")
    queries = assigned.withColumn("shard", F.col("shards")[0]).join(parts, "shard")
    queries = queries.withColumn("chunk", part("query")).select("shard", every("part"), "chunk", "id", "vector", F.lit(None).cast("long").alias("copies"), F.lit(None).cast("array<long>").alias("edges"))
    cells = graph.union(queries.select(fields)).groupBy("shard", "part", "chunk")
    return stored(cells.applyInArrow(lambda cell: _found(cell, similar), "id long, links long, root long"), "found")


def _nearest(near: np.ndarray, number: int) -> np.ndarray:
    """Places of the greatest values of every row, the greatest first."""
    places = np.argpartition(-near, number, axis=1)[:, :number]
    order = np.argsort(-np.take_along_axis(near, places, 1), axis=1, kind="stable")
    return np.take_along_axis(places, order, 1)


def _pruned_edges(cell: pa.Table) -> pa.Table:
    """For each vector up to ``EDGES`` near ones, none much nearer to a chosen one than to the vector."""
    x = _matrix(cell.column("vector")).astype(np.float32)
    ids = cell.column("id").to_numpy()
    edges = np.full((len(x), EDGES), -1)
    most = min(4 * EDGES, len(x) - 1)
    for first in range(0, len(x) if most else 0, 256):
        rows = np.arange(first, min(first + 256, len(x)))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        pool = np.argpartition(-near, most - 1, axis=1)[:, :most]
        far = 2 - 2 * np.take_along_axis(near, pool, 1)
        order = np.argsort(far, axis=1)
        pool, far = np.take_along_axis(pool, order, 1), np.take_along_axis(far, order, 1)
        left = np.ones(pool.shape, bool)
        for edge in range(EDGES):
            some = np.flatnonzero(left.any(1))
            best = left[some].argmax(1)
            chosen = pool[some, best]
            edges[rows[some], edge] = chosen
            between = 2 - 2 * np.einsum("rd,rpd->rp", x[chosen], x[pool[some]])
            left[some] &= SPREAD**2 * between > far[some]
            left[some, best] = False
    kept = edges >= 0
    # Edges lead both ways, so that every vector can be reached.
    a, b = np.repeat(ids, kept.sum(1)), ids[edges[kept]]
    both = np.concatenate([np.stack([a, b], 1), np.stack([b, a], 1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    own, start = np.unique(both[:, 0], return_index=True)
    alone = np.setdiff1d(ids, own)
    bounds = np.concatenate([start, np.full(len(alone) + 1, len(both))])
    return pa.table({"id": np.concatenate([own, alone]), "edges": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(both[:, 1], pa.int64()))})


def _found(cell: pa.Table, similar: float) -> pa.Table:
    """Search the queries of a cell, which have no edges, among its members."""
    is_query = cell.column("copies").is_null().to_numpy()
    members, queries = cell.filter(pa.array(~is_query)), cell.filter(pa.array(is_query))
    ids, asked = members.column("id").to_numpy(), queries.column("id").to_numpy()
    if not len(asked) or not len(ids):
        return pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "root")})
    x, q = _matrix(members.column("vector")), _matrix(queries.column("vector"))
    linked = _reached(x.astype(np.float32), q.astype(np.float32), _adjacency(members.column("edges"), ids), similar)
    row, column = np.nonzero(linked)
    for first in range(0, len(row), 1 << 16):
        some = slice(first, first + (1 << 16))
        linked[row[some], column[some]] = np.einsum("pd,pd->p", q[row[some]], x[column[some]]) >= similar
    linked &= asked[:, None] != ids
    links = linked.astype(float) @ members.column("copies").to_numpy().astype(float)  # exact up to 2**53
    root, member_root = _roots(linked, asked, ids)
    met = linked.any(0)
    return pa.table({
        "id": np.concatenate([asked, ids[met]]),
        "links": np.concatenate([links.astype(np.int64), np.zeros(met.sum(), np.int64)]),
        "root": np.concatenate([root, member_root[met]]),
    })


def _roots(linked: np.ndarray, asked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each query and each member reaches by links of this cell."""
    none = np.iinfo(np.int64).max
    asked, ids = asked.copy(), ids.copy()
    while True:
        up = np.minimum(asked, np.where(linked, ids, none).min(1))
        down = np.minimum(ids, np.where(linked, up[:, None], none).min(0))
        if (up == asked).all() and (down == ids).all():
            return asked, ids
        asked, ids = up, down


def _adjacency(edges: pa.ChunkedArray, ids: np.ndarray) -> np.ndarray:
    """Edges as places among the members, padded with -1; those to other shards are left out."""
    order = np.argsort(ids)
    lists = edges.combine_chunks()
    ends = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    at = np.minimum(np.searchsorted(ids, ends, sorter=order), len(ids) - 1)
    here = ids[order[at]] == ends
    owner, ends = owner[here], order[at[here]]
    each = np.bincount(owner, minlength=len(ids))
    table = np.full((len(ids), max(1, each.max())), -1)
    table[owner, np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)] = ends
    return table


def _reached(x: np.ndarray, q: np.ndarray, edges: np.ndarray, similar: float) -> np.ndarray:
    """Which members each query finds with a cosine of about ``similar`` or more."""
    near = similar - 1e-4
    row = np.arange(len(q))[:, None]
    seen = np.zeros((len(q), len(x) + 1), bool)  # the last column is what -1 points to
    seen[:, -1] = True
    medoid = int((x @ x.mean(0)).argmax())
    seen[:, medoid] = True
    beam = np.full((len(q), BEAM), -1)
    beam[:, 0] = medoid
    scores = np.full((len(q), BEAM), -9.0, np.float32)
    scores[:, 0] = q @ x[medoid]
    open_ = beam >= 0
    hits = np.zeros(seen.shape, bool)
    hits[:, medoid] = scores[:, 0] >= near
    while (active := np.flatnonzero(open_.any(1))).size:
        best = np.where(open_[active], scores[active], -10).argmax(1)
        open_[active, best] = False
        ends = edges[beam[active, best]]
        fresh = ~seen[active[:, None], ends]
        score = np.where(fresh, np.einsum("qd,qed->qe", q[active], x[ends]), -9)
        seen[active[:, None], ends] = True
        hits[active[:, None], ends] |= score >= near
        ends, scored = np.concatenate([beam[active], ends], 1), np.concatenate([scores[active], score], 1)
        state = np.concatenate([open_[active], fresh], 1)
        top = np.argpartition(-scored, BEAM - 1, axis=1)[:, :BEAM]
        beam[active], scores[active], open_[active] = (np.take_along_axis(v, top, 1) for v in (ends, scored, state))
    hits[:, -1] = False
    who, what = np.nonzero(hits)
    while len(who):
        more = []
        for first in range(0, len(who), 1 << 14):
            asks = np.repeat(who[first : first + (1 << 14)], edges.shape[1])
            ends = edges[what[first : first + (1 << 14)]].reshape(-1)
            fresh = ~seen[asks, ends]
            pairs = np.unique(asks[fresh] * seen.shape[1] + ends[fresh])
            asks, ends = pairs // seen.shape[1], pairs % seen.shape[1]
            seen[asks, ends] = True
            good = np.einsum("pd,pd->p", q[asks], x[ends]) >= near
            more.append((asks[good], ends[good]))
        who, what = (np.concatenate(side) for side in zip(*more))
        hits[who, what] = True
    return hits[:, :-1]


def _recall(vectors: DataFrame, number: int, found: DataFrame, similar: float) -> float:
    """Share of the links of some vectors, by exhaustive comparison, that the search found."""
    asked = _picked(vectors, "audit", AUDITED, number)
    if not asked.num_rows:
        return 1.0
    by_length: dict[int, list] = {}
    for name, vector in zip(asked.column(0).to_pylist(), asked.column(1)):
        by_length.setdefault(len(vector), []).append((name, _unit(vector.values.to_numpy())))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length, some in by_length.items():
                rows = batch.filter(pa.array(lengths == length))
                if rows.num_rows:
                    near = _matrix(rows.column("vector")) @ np.array([row for _, row in some]).T >= similar
                    near &= rows.column("id").to_numpy()[:, None] != np.array([name for name, _ in some])
                    total += int(rows.column("copies").to_numpy() @ near.sum(1))
        yield pa.record_batch([pa.array([total])], ["links"])

    real = vectors.mapInArrow(count, "links long").agg(F.sum("links")).first()[0]
    got = found.where(F.col("id").isin(asked.column(0).to_pylist())).agg(F.sum("links")).first()[0] or 0
    return got / real if real else 1.0
