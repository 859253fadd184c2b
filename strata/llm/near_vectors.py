"""Near-duplicate embeddings by range search in a flat proximity graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from strata.llm.components import connected_components
from strata.llm.words import hash_share
from strata.session import materialize, ship_package

#: Vectors of a shard that one task indexes or searches for. A larger shard is cut up, and all its pieces are compared.
BLOCK = 2048
#: Most cluster centres, and vectors from which they are chosen.
CENTRES, CENTRE_SAMPLE = 256, 20_000
#: Graph degree before edges are made mutual, and candidates among which a vector's neighbours are chosen.
DEGREE, NEAREST, RANDOM = 12, 48, 24
#: Candidates that the greedy search keeps, and how far below the threshold it still follows edges.
BEAM, SLACK = 16, 0.03
#: Vectors whose links are counted by brute force, and the share of those that must have been found.
AUDITED, LEAST_RECALL = 200, 0.99


def unit_rows(column) -> np.ndarray:
    """The vectors of an Arrow list column, scaled to length 1."""
    rows = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Cluster centres far from each other, each the farthest from those before, so that no dense group is divided."""
    chosen, nearest = [0], np.full(len(sample), -2.0)
    while len(chosen) < min(count, len(sample)):
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
        chosen.append(int(nearest.argmin()))
    return sample[chosen]


def pruned_neighbours(vectors: np.ndarray, slope: float = 1.2) -> np.ndarray:
    """Neighbours of each vector (-1 where there are fewer), chosen so that they lie in different directions.

    From the nearest and some random others, the nearest is taken and all candidates dropped that are much nearer to it
    than to the vector itself, and so on.
    """
    count, rng = len(vectors), np.random.default_rng(len(vectors))
    distance = np.sqrt(np.maximum(0, 2 - 2 * vectors @ vectors.T))
    np.fill_diagonal(distance, np.inf)
    near = min(NEAREST, count - 1)
    candidates = np.hstack([np.argpartition(distance, near - 1, axis=1)[:, :near] if near else np.empty((count, 0), int),
                            rng.integers(0, count, (count, RANDOM))])
    gap = np.take_along_axis(distance, candidates, 1)
    neighbours, rows = np.full((count, DEGREE), -1), np.arange(count)
    for k in range(DEGREE):
        best = gap.argmin(axis=1)
        open_, node = np.isfinite(gap[rows, best]), candidates[rows, best]
        neighbours[open_, k] = node[open_]
        own = np.take_along_axis(distance, candidates, 1)
        between = distance[node[:, None], candidates]
        gap[(slope * between <= own) | (candidates == node[:, None])] = np.inf
    return neighbours


def local_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows reaches through the links ``a``, ``b``."""
    label = np.arange(count)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = np.minimum(label, label[label])
        if (label == before).all():
            return label


def padded_edges(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Mutual edges as a row of neighbours for each node, filled up with -1."""
    pairs = np.unique(np.concatenate([a * count + b, b * count + a]))
    start, end = pairs // count, pairs % count
    degree = np.bincount(start, minlength=count)
    edges = np.full((count, max(1, degree.max(initial=0))), -1)
    edges[start, np.arange(len(pairs)) - np.repeat(np.cumsum(degree) - degree, degree)] = end
    return edges


def range_search(queries: np.ndarray, nodes: np.ndarray, edges: np.ndarray, threshold: float,
                 among: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of at least ``threshold``, found by walking the graph.

    Each query starts from a medoid of every connected part and moves greedily to nearer nodes, keeping the best few. From
    what it then has within range it follows edges as long as they lead to more nodes in range. With ``among``, the queries
    are the nodes themselves, and each has itself within range.
    """
    count, centre = len(nodes), nodes @ nodes.mean(axis=0)
    a, k = np.nonzero(edges >= 0)
    part = local_components(count, a, edges[a, k])
    order = np.lexsort((-centre, part))
    medoids = order[np.unique(part[order], return_index=True)[1]]
    seen = np.zeros((len(queries), count), bool)
    seen[:, medoids] = True
    first = queries @ nodes[medoids].T
    keep = np.argsort(-first, axis=1)[:, :BEAM]
    near, q = [(rows := np.nonzero(first >= threshold - SLACK))[0] * count + medoids[rows[1]]], np.arange(len(queries))
    ids, score = medoids[keep], np.take_along_axis(first, keep, 1)
    to_visit = score.copy()
    if among:
        near.append(q * count + q)
    while len(q):
        best = to_visit.argmax(axis=1)
        rows = np.arange(len(q))
        going = to_visit[rows, best] > -np.inf
        q, ids, score, to_visit, best = q[going], ids[going], score[going], to_visit[going], best[going]
        if not len(q):
            break
        rows = np.arange(len(q))
        to_visit[rows, best] = -np.inf
        new = edges[ids[rows, best]]
        fresh = (new >= 0) & ~seen[q[:, None], new]
        r, c = np.nonzero(fresh)
        seen[q[r], new[r, c]] = True
        cosine = np.full(new.shape, -np.inf)
        cosine[r, c] = np.einsum("ij,ij->i", queries[q[r]], nodes[new[r, c]])
        r, c = np.nonzero(cosine >= threshold - SLACK)
        near.append(q[r] * count + new[r, c])
        all_ids, all_score = np.hstack([ids, new]), np.hstack([score, cosine])
        all_visit = np.hstack([to_visit, cosine])
        keep = np.argsort(-all_score, axis=1)[:, :BEAM]
        ids, score, to_visit = (np.take_along_axis(x, keep, 1) for x in (all_ids, all_score, all_visit))
    found, frontier = near, np.concatenate(near)
    while len(frontier):
        reached = []
        for part_ in np.array_split(frontier, len(frontier) // 20_000 + 1):
            query, node = np.repeat(part_ // count, edges.shape[1]), edges[part_ % count].ravel()
            new = np.flatnonzero((node >= 0) & ~seen[query, node])
            pairs = np.unique(query[new] * count + node[new])
            seen[pairs // count, pairs % count] = True
            cosine = np.einsum("ij,ij->i", queries[pairs // count], nodes[pairs % count])
            reached.append(pairs[cosine >= threshold - SLACK])
        frontier = np.concatenate(reached)
        found.append(frontier)
    pairs = np.concatenate(found)
    return pairs // count, pairs % count


def assign_shards(points: DataFrame, overlap: int) -> DataFrame:
    """Put each vector into the shards of its ``overlap`` nearest cluster centres, and large shards into pieces."""
    total = points.count()
    sample = points.where(hash_share("first", 2) < CENTRE_SAMPLE / max(total, 1)).select("embedding", "width").toArrow()
    centres = {}
    for width in sample["width"].unique().to_pylist():
        own = unit_rows(sample.filter(pc.equal(sample["width"], width))["embedding"].combine_chunks())
        centres[width] = choose_centres(own, min(CENTRES, max(4, total // BLOCK)))

    def run(batches):
        for batch in batches:
            shards = []
            for row, width in zip(batch.column("embedding").to_pylist(), batch.column("width").to_pylist()):
                own = centres.get(width)
                shards.append([0] if own is None else np.sort(np.argsort(-(own @ np.array(row)), kind="stable")[:overlap]).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))],
                                             names=[*batch.schema.names, "shards"])

    schema = "label int, width int, first long, weight long, embedding array<double>, shards array<int>"
    placed = materialize(points.select("label", "width", "first", "weight", "embedding").mapInArrow(run, schema), "placed")
    members = placed.withColumn("shard", F.explode("shards"))
    pieces = members.groupBy("label", "width", "shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("pieces"))
    return materialize(members.join(materialize(pieces, "pieces"), ["label", "width", "shard"]).withColumn(
        "piece", F.pmod(F.xxhash64("first"), "pieces").cast("int")), "members")


def build_graph(members: DataFrame) -> DataFrame:
    """Neighbours of each vector, united over all shards that hold it."""
    def build(table):
        ids = table["first"].to_numpy()
        neighbours = pruned_neighbours(unit_rows(table["embedding"].combine_chunks()))
        lists = [ids[own[own >= 0]] for own in neighbours]
        return pa.table({"first": ids, "neighbours": pa.array(lists, pa.list_(pa.int64()))})

    shards = members.groupBy("label", "width", "shard", "piece").applyInArrow(build, "first long, neighbours array<long>")
    return materialize(shards.groupBy("first").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "graph")


def search_graph(members: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """Links of each vector (``n_links``, copies included) and a vector it is connected with (``root``), by shard.

    Every piece of a shard is searched for the vectors of every piece. A pair that shares several shards counts in the first.
    """
    def search(key, table):
        shard, left, right = (key[i].as_py() for i in (2, 3, 4))
        ids, weight, piece = (table[name].to_numpy() for name in ("first", "weight", "piece"))
        vectors, shards = unit_rows(table["embedding"].combine_chunks()), table["shards"].to_pylist()
        query, node = np.flatnonzero(piece == left), np.flatnonzero(piece == right)
        if not len(query) or not len(node):
            return pa.table({"first": ids[:0], "n_links": weight[:0], "root": ids[:0]})
        place = {own: i for i, own in enumerate(ids[node].tolist())}
        lists = table["neighbours"].to_pylist()
        edges = [(i, place[other]) for i, own in enumerate(node) for other in lists[own] if other in place]
        start, end = np.array(edges, np.int64).reshape(-1, 2).T
        a, b = range_search(vectors[query], vectors[node], padded_edges(len(node), start, end), threshold, left == right)
        a, b = query[a], node[b]
        a, b = np.minimum(a, b), np.maximum(a, b)
        a, b = np.divmod(np.unique((a * len(ids) + b)[a != b]), len(ids))
        exact = [np.einsum("ij,ij->i", vectors[a[s:s + 50_000]], vectors[b[s:s + 50_000]]) for s in range(0, len(a), 50_000)]
        linked = np.concatenate([*exact, np.empty(0)]) >= threshold
        a, b = a[linked], b[linked]
        wide = np.full((len(ids), max(map(len, shards))), -1)
        for i, own in enumerate(shards):
            wide[i, :len(own)] = own
        own_a, own_b = wide[a], wide[b]
        common = np.where((own_a[:, :, None] == own_b[:, None, :]).any(axis=2) & (own_a >= 0), own_a, 1 << 30).min(axis=1)
        counts = common == shard
        links = np.bincount(a[counts], weight[b[counts]], len(ids)) + np.bincount(b[counts], weight[a[counts]], len(ids))
        root = np.full(len(ids), np.iinfo(np.int64).max)
        group = local_components(len(ids), a, b)
        np.minimum.at(root, group, ids)
        return pa.table({"first": ids, "n_links": links.astype(np.int64), "root": root[group]})

    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    rows = members.join(graph, "first").select("*", others).withColumns(
        {"left": F.least("piece", "other"), "right": F.greatest("piece", "other")})
    return materialize(rows.groupBy("label", "width", "shard", "left", "right").applyInArrow(
        search, "first long, n_links long, root long"), "found")


def audit_recall(points: DataFrame, links: DataFrame, threshold: float) -> float:
    """The share of the links of some vectors, counted by brute force over all, that the search has found."""
    total = max(points.count(), 1)
    chosen = points.where(hash_share("first", 5) < AUDITED / total).select("first", "label", "width", "embedding").toArrow()
    if not chosen.num_rows:
        return 1.0
    ids, label, width = (chosen[name].to_numpy() for name in ("first", "label", "width"))
    vectors = [np.array(row) / np.linalg.norm(row) for row in chosen["embedding"].to_pylist()]

    def count(batches):
        sums = np.zeros(len(ids), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            other, labels, widths, weight = (batch.column(n).to_numpy() for n in ("first", "label", "width", "weight"))
            for own_width in set(widths.tolist()) & set(width.tolist()):
                rows = np.flatnonzero(widths == own_width)
                block = unit_rows(batch.column("embedding").take(pa.array(rows)))
                for i in np.flatnonzero(width == own_width):
                    near = (block @ vectors[i] >= threshold) & (labels[rows] == label[i]) & (other[rows] != ids[i])
                    sums[i] += weight[rows][near].sum()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(sums)], names=["first", "n"])

    truth = points.select("first", "label", "width", "weight", "embedding").mapInArrow(count, "first long, n long")
    found = truth.groupBy("first").agg(F.sum("n").alias("n")).join(links, "first", "left").agg(
        F.sum("n"), F.sum(F.least("n", F.coalesce("n_links", F.lit(0))))).first()
    return found[1] / found[0] if found[0] else 1.0


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link embeddings of the same label whose cosine is at least ``threshold``, and group what is connected.

    ``vectors`` has ``vec_id`` (long), ``embedding`` and ``label``. Returns ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether that is the vector itself), a row for each
    row of ``vectors``. A vector links with nothing if it or its label is NULL, if it is zero, or if it holds a NULL or an
    infinite or undefined number. Vectors of different lengths do not link.

    Equal vectors are one point with a weight. Points go to the shards of their nearest cluster centres, a graph is built
    in each, and the graphs are united and searched. No pair below the threshold is linked. A brute-force audit counts the
    links of some vectors; while too few were found, the search is repeated with more overlap between shards.
    """
    ship_package(vectors.sparkSession)
    value = F.col("embedding").cast("array<double>")
    sound = (F.col("label").isNotNull() & F.exists(value, lambda x: x != 0)
             & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    digests = [F.xxhash64(value).alias("digest_a"), F.xxhash64(F.lit(1), value).alias("digest_b")]
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), value.alias("embedding"), *digests,
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    key = ["label", "digest_a", "digest_b"]
    points = materialize(rows.where("sound AND vec_id IS NOT NULL").groupBy(*key).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("weight"), F.min_by("embedding", "vec_id").alias("embedding")
    ).withColumn("width", F.size("embedding")), "points")
    overlap = 3
    while True:
        members = assign_shards(points, overlap)
        found = search_graph(members, build_graph(members), threshold)
        links = materialize(found.groupBy("first").agg(F.sum("n_links").alias("n_links")), "links")
        if audit_recall(points, links, threshold) >= LEAST_RECALL or overlap >= CENTRES:
            break
        overlap *= 2
    groups = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    known = materialize(points.select(*key, "first", "weight").join(links, "first", "left").join(
        groups, F.col("first") == F.col("node"), "left").select(
        *key, (F.col("weight") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component")), "known")
    result = rows.withColumns({name: F.when(F.col("sound"), F.col(name)) for name in key}).join(known, key, "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return result.select("vec_id", F.coalesce(F.when(F.col("vec_id").isNotNull(), F.col("n_links")), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
