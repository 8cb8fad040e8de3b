"""Near-duplicate embeddings through a robust-pruned proximity graph.

Every vector joins the shards of its closest centres, so that shards overlap and
close vectors on a border still meet.  Each shard builds a flat graph.  Vectors
enter in batches of similar ones; a greedy beam search from the closest medoids
collects candidates, and robust pruning keeps those that no kept neighbour makes
redundant.  The adjacency lists that a vector has in its shards are united.

Links come from searches of the united graph.  A search runs greedily from the
closest medoids of a shard, then expands over all neighbours within the range (and a
little beyond it), and verifies what it finds in double precision.  A vector
first searches the shards it joined.  Each link leads on to the shards that the
other vector joined, where the next search starts from that vector, until no link
leads to a shard where the vector has not been.  So a group of close vectors may
spread over any number of shards, and no table of all its pairs is needed.  A
vector is at home in the shard of its closest centre, and counts as a link there
only.

An audit compares a bounded number of vectors with all others.  If the searches
found too few of their links, they are run again with a wider beam and margin.

Equal vectors are indexed once and counted.
"""

from __future__ import annotations

import warnings
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.common import settle
from crewlens.llm.components import connected_components, merge_labels
from crewlens.sources.tables import read_table
from crewlens.workers import ship_with_tasks

DEGREE = 24
BEAM = 32
ALPHA = 1.2
SHARD_ROWS = 4_000  # vectors per centre, on average
SAMPLE_ROWS = 20_000  # at most this many vectors fit the centres
OVERLAP = 3  # shards that a vector joins
BATCH = 512
BATCH_MATES = 12
CELL_ROWS = 64  # vectors per medoid of a graph, on average
MOST_MEDOIDS = 1_024
ENTRIES = 4  # medoids from which a search starts
SEARCH_CELLS = 1 << 25  # marks of visited vectors that a task holds at a time
AUDIT_ROWS = 4_000  # vectors whose links are compared with those of a search through all vectors
LEAST_RECALL = 0.95
WIDTHS = (1, 2, 4)  # beams and margins, as multiples, that are tried until the recall suffices
MARGIN = 0.02  # vectors this far below the range are still expanded


def unit_rows(vectors) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    stacked = np.stack([np.asarray(v, np.float64) for v in vectors])
    stacked = stacked / np.abs(stacked).max(axis=1, keepdims=True)  # very large or small numbers keep their direction
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from a fixed start."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def closest_shards(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The OVERLAP closest centres of each vector, the closest (its own shard) first."""
    return np.argsort(-(vectors @ centres.T), axis=1, kind="stable")[:, :OVERLAP]


class Graph:
    """Neighbour lists over the vectors of one shard; -1 pads short lists."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray | None = None):
        self.vectors = vectors.astype(np.float32)
        some = np.random.default_rng(1).permutation(len(vectors))[:SAMPLE_ROWS]
        centres = fit_centres(self.vectors[some], min(MOST_MEDOIDS, 1 + len(vectors) // CELL_ROWS), rounds=3)
        near = [self.vectors[low : low + BATCH] @ centres.T for low in range(0, len(vectors), BATCH)]
        self.cells, likeness = np.concatenate([n.argmax(axis=1) for n in near]), np.concatenate([n.max(axis=1) for n in near])
        closest_first = np.lexsort((-likeness, self.cells))
        self.medoids = closest_first[np.unique(self.cells[closest_first], return_index=True)[1]]
        self.neighbours = np.full((len(vectors), DEGREE), -1, np.int32) if neighbours is None else neighbours

    def beam_search(self, wanted: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Closest vectors found for each wanted one, best first, and their cosines; all searches advance together."""
        n = len(wanted)
        ids = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -2.0, np.float32)
        done = np.ones((n, beam), bool)
        likeness = wanted @ self.vectors[self.medoids].T
        entries = np.argsort(-likeness, axis=1)[:, :ENTRIES]
        first = slice(0, entries.shape[1])
        ids[:, first], near[:, first], done[:, first] = self.medoids[entries], np.take_along_axis(likeness, entries, 1), False
        rows = np.arange(n)
        while len(rows):
            at = (~done[rows]).argmax(axis=1)  # the best candidate not yet expanded
            done[rows, at] = True
            fresh = self.neighbours[ids[rows, at]]
            known = (fresh[:, :, None] == ids[rows][:, None, :]).any(axis=2) | (fresh < 0)
            likeness = np.einsum("qd,qkd->qk", wanted[rows], self.vectors[fresh])
            likeness[known] = -2.0
            all_ids, all_near = np.hstack([ids[rows], fresh]), np.hstack([near[rows], likeness])
            all_done = np.hstack([done[rows], known])
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[rows], near[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_near, best, 1)
            done[rows] = np.take_along_axis(all_done, best, 1) | (near[rows] < -1.5)
            rows = rows[~done[rows].all(axis=1)]
        return np.where(near > -1.5, ids, -1), near

    def prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Robust pruning: keep the closest candidate, drop those much closer to it than to the point, repeat."""
        own = self.vectors[points]
        candidates = np.sort(candidates, axis=1)
        usable = (candidates >= 0) & (candidates != points[:, None])
        usable[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        others = self.vectors[candidates]
        distance = np.maximum(1 - np.einsum("pd,pkd->pk", own, others), 0)
        kept = np.full((len(points), DEGREE), -1, np.int32)
        rows = np.arange(len(points))
        for place in range(DEGREE):
            best = np.where(usable, distance, np.inf).argmin(axis=1)
            alive = usable[rows, best]
            if not alive.any():
                break
            kept[alive, place] = candidates[rows, best][alive]
            to_best = 1 - np.einsum("pd,pkd->pk", others[rows, best], others)
            # Squared distances, so ALPHA counts twice.
            usable &= ALPHA**2 * to_best > distance
            usable[rows, best] = False
        return kept

    def insert(self, points: np.ndarray, mates: np.ndarray) -> None:
        """Add ``points``; ``mates`` are these and others of their cells, which a search may not reach yet."""
        found, _ = self.beam_search(self.vectors[points])
        alike = self.vectors[points] @ self.vectors[mates].T
        alike[points[:, None] == mates] = -2.0
        mates = mates[np.argsort(-alike, axis=1)[:, :BATCH_MATES]]
        self.neighbours[points] = self.prune(points, np.hstack([found, mates, self.neighbours[points]]))
        # Edges back; lists that overflow are pruned again.
        source = np.repeat(points, DEGREE)
        target = self.neighbours[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        receivers, first, sizes = np.unique(target, return_index=True, return_counts=True)
        for width in (DEGREE, 4 * DEGREE, len(points)):  # few receivers get very many edges
            group = (sizes <= width) & (sizes > 0)
            if group.any():
                longest = int(sizes[group].max())
                places = first[group][:, None] + np.arange(longest)
                extra = np.where(np.arange(longest) < sizes[group][:, None], source[np.minimum(places, len(source) - 1)], -1)
                for low in range(0, int(group.sum()), BATCH):
                    some = receivers[group][low : low + BATCH]
                    self.neighbours[some] = self.prune(some, np.hstack([self.neighbours[some], extra[low : low + BATCH]]))
                sizes = np.where(group, 0, sizes)

    def build(self) -> None:
        order = np.argsort(self.cells, kind="stable")
        for low in range(0, len(order), BATCH):
            self.insert(order[low : low + BATCH], order[max(0, low - 2 * CELL_ROWS) : low + BATCH])

    @cached_property
    def both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """All edges in both directions: where the list of each vector begins, and the lists.

        A vector that is in nobody's short list is still reached from those in its own.
        """
        total = len(self.vectors)
        source, place = np.nonzero(self.neighbours >= 0)
        target = self.neighbours[source, place].astype(np.int64)
        source, target = np.divmod(np.unique(np.concatenate([source * total + target, target * total + source])), total)
        return np.searchsorted(source, np.arange(total + 1)), target

    def within_range(self, wanted: np.ndarray, start: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``wanted``, vector) that may have a cosine of ``least`` or more.

        The search starts from medoids and, once it is close, from ``start``.
        """
        total, border = len(self.vectors), least - MARGIN * width
        begins, edges = self.both_ways
        visited = np.zeros(len(wanted) * total, bool)
        found, near = self.beam_search(wanted, BEAM * width)
        row, place = np.nonzero((found >= 0) & (near >= border))
        waiting = np.union1d(row * total + found[row, place], np.arange(len(wanted)) * total + start)
        hits = []
        while len(waiting):  # expand everything inside the border
            visited[waiting] = True
            inside = []
            for low in range(0, len(waiting), 1 << 15):
                row, at = np.divmod(waiting[low : low + (1 << 15)], total)
                near = np.einsum("id,id->i", wanted[row], self.vectors[at])
                hits.append(waiting[low : low + (1 << 15)][near >= least - 1e-4])
                row, at = row[near >= border], at[near >= border]
                sizes = begins[at + 1] - begins[at]
                places = np.arange(sizes.sum()) + np.repeat(begins[at] - np.cumsum(sizes) + sizes, sizes)
                key = np.repeat(row * total, sizes) + edges[places]
                key = np.unique(key[~visited[key]])
                visited[key] = True
                inside.append(key)
            waiting = np.concatenate(inside)
        return np.divmod(np.concatenate(hits), total)


def _assign(frames, centres):
    for frame in frames:
        if len(frame):
            shards = closest_shards(unit_rows(frame["vector"]), centres)
            out = frame.loc[frame.index.repeat(shards.shape[1])].reset_index(drop=True)
            out["joins"] = list(np.repeat(shards.astype(np.int32), shards.shape[1], axis=0))
            out["shard"] = shards.ravel().astype(np.int32)
            out["own"] = np.tile(np.arange(shards.shape[1]) == 0, len(frame))
            yield out


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id", ignore_index=True)
    graph, ids = Graph(unit_rows(rows["vector"])), rows["vec_id"].to_numpy()
    graph.build()
    return pd.DataFrame({"vec_id": ids, "near": [ids[line[line >= 0]].tolist() for line in graph.neighbours]})


def _shard_graph(rows: pd.DataFrame, exact: np.ndarray) -> Graph:
    """The part of the united graph that lies among ``rows``, which are sorted by id."""
    ids, sizes = rows["vec_id"].to_numpy(), rows["near"].map(len).to_numpy()
    source = np.repeat(np.arange(len(ids)), sizes)
    named = np.concatenate([*rows["near"], np.zeros(0, np.int64)]).astype(np.int64)
    target = np.searchsorted(ids, named).clip(0, len(ids) - 1)
    inside = ids[target] == named
    source, target = source[inside], target[inside]
    sizes = np.bincount(source, minlength=len(ids))
    neighbours = np.full((len(ids), max(1, sizes.max())), -1, np.int32)
    neighbours[source, np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = target
    return Graph(exact, neighbours)


def _search_shard(rows: pd.DataFrame, least: float, width: int) -> pd.DataFrame:
    """Links between the vectors that ask in a shard and its members, found over the graph.

    Vectors that ask start from ``start``, a member.  For each vector with links:
    how many rows it links with among those at home in the shard, a parent in a
    spanning forest, and the shards that its links joined, each with one of these
    links.
    """
    rows = rows.sort_values("vec_id", ignore_index=True)
    exact, ids, copies = unit_rows(rows["vector"]), rows["vec_id"].to_numpy(), rows["copies"].to_numpy(np.int64)
    own, joins = rows["own"].to_numpy(), np.stack(rows["joins"].to_numpy())
    shards, place = np.unique(joins, return_inverse=True)
    place = place.reshape(joins.shape)
    labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    leads = np.full((len(ids), len(shards)), -1, np.int32)
    members, asking = np.flatnonzero(rows["near"].notna()), np.flatnonzero(rows["start"].notna())
    graph = _shard_graph(rows.iloc[members], exact[members])
    start = np.searchsorted(ids[members], rows["start"].iloc[asking].to_numpy(np.int64))
    step = max(1, min(BATCH, SEARCH_CELLS // len(members)))
    for low in range(0, len(asking), step):
        some = asking[low : low + step]
        a, b = graph.within_range(exact[some].astype(np.float32), start[low : low + step], least, width)
        a, b = some[a], members[b]
        sure = [np.einsum("id,id->i", exact[a[i : i + 65536]], exact[b[i : i + 65536]]) >= least for i in range(0, len(a), 65536)]
        keep = np.concatenate([*sure, np.zeros(0, bool)]) & (a != b)
        a, b = a[keep], b[keep]
        if len(a):
            np.add.at(links, a[own[b]], copies[b[own[b]]])
            labels = merge_labels(labels, a, b)
            for joined in place.T:
                leads[a, joined[b]] = b
                leads[b, joined[a]] = a
    linked = np.flatnonzero((leads >= 0).any(axis=1))
    onward = [[{"shard": int(shards[s]), "start": int(ids[leads[i, s]])} for s in np.flatnonzero(leads[i] >= 0)] for i in linked]
    return pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked], "parent": ids[labels[linked]],
                         "leads": pd.Series(onward, dtype=object)})


def near_vectors(table: DataFrame, least: float = 0.95, shard_rows: int = SHARD_ROWS,
                 sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links between the vectors of ``table`` (``vec_id``, ``embedding``) by cosine.

    Returns ``vec_id``, ``n_links`` (other rows at a cosine of ``least`` or
    more), ``component_id`` (smallest id reachable over links, the row's own
    included) and ``kept`` (whether it names its component).  Vectors that are
    null, empty, zero, or hold null or non-finite numbers link with nothing.
    Vectors of another length than the most common one are compared among
    themselves.  Rows that repeat an id link like other copies.

    The centres are fitted on at most ``sample_rows`` vectors; all are indexed.
    """
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = settle(table.withColumn("usable", usable))
    distinct = settle(rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    found = None
    for size in [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]:
        part = _links(distinct.where(F.size("vector") == size), least, shard_rows, sample_rows)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = settle(found)
    forest = found.where("parent < vec_id").select(F.col("vec_id").alias("child"), "parent")
    components = connected_components(forest).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    named = settle(distinct.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    linked = rows.withColumn("vector", F.when(F.col("usable"), F.col("vector"))).join(named, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(distinct: DataFrame, least: float, shard_rows: int, sample_rows: int) -> DataFrame:
    total = distinct.count()
    drawn = F.xxhash64("vec_id")
    sample = distinct.select(drawn.alias("drawn"), "vec_id", "vector").orderBy("drawn").limit(max(sample_rows, AUDIT_ROWS)).collect()
    fitting = unit_rows([r["vector"] for r in sample[:sample_rows]])
    centres = fit_centres(fitting, min(len(fitting), max(1, round(total / shard_rows))))
    dealt = settle(distinct.mapInPandas(partial(_assign, centres=centres),
                                        "vector array<double>, vec_id long, copies long, joins array<int>, shard int, own boolean"))
    lists = dealt.groupBy("shard").applyInPandas(_build_shard, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    graph = settle(dealt.join(united, "vec_id"))
    audited = sample[:AUDIT_ROWS]
    true = count_links(distinct, audited, least)
    for width in WIDTHS:
        found = _search(graph, least, width)
        counted = found.where(drawn <= audited[-1]["drawn"]).agg(F.sum("n_links")).first()[0] or 0
        if counted >= LEAST_RECALL * true:
            return found
    warnings.warn(f"near vectors: {counted} of {true} audited links found", stacklevel=2)
    return found


def _search(graph: DataFrame, least: float, width: int) -> DataFrame:
    """Search the shards each vector joined, then those its links lead to, until no link leads anywhere new."""
    search = partial(_search_shard, least=least, width=width)
    schema = "vec_id long, n_links long, parent long, leads array<struct<shard: int, start: long>>"
    found = settle(graph.withColumn("start", F.col("vec_id")).groupBy("shard").applyInPandas(search, schema))
    every, asked = found, graph.select("vec_id", "shard")
    while True:
        leads = found.select("vec_id", F.explode("leads").alias("lead")).groupBy("vec_id", "lead.shard").agg(
            F.min("lead.start").alias("start"))
        fresh = settle(leads.join(asked, ["vec_id", "shard"], "left_anti"))
        if fresh.isEmpty():
            return every
        asking = graph.where("own").drop("shard", "own", "near").join(fresh, "vec_id").withColumn("own", F.lit(False))
        hosts = graph.join(fresh.select("shard").distinct(), "shard", "left_semi")
        found = settle(hosts.unionByName(asking, allowMissingColumns=True).groupBy("shard").applyInPandas(search, schema))
        every, asked = every.unionByName(found), asked.unionByName(fresh.select("vec_id", "shard"))


def count_links(distinct: DataFrame, audited: list, least: float) -> int:
    """Links of the ``audited`` rows, by comparing them with all of ``distinct`` (``vec_id``, ``vector``, ``copies``)."""
    ids, wanted = np.array([r["vec_id"] for r in audited]), unit_rows([r["vector"] for r in audited]).T

    def count(frames):
        for frame in frames:
            for low in range(0, len(frame), BATCH):
                part = frame.iloc[low : low + BATCH]
                near = (unit_rows(part["vector"]) @ wanted >= least) & (part["vec_id"].to_numpy()[:, None] != ids)
                yield pd.DataFrame({"n": [int(near.sum(axis=1) @ part["copies"].to_numpy())]})

    return distinct.select("vec_id", "vector", "copies").mapInPandas(count, "n long").agg(F.sum("n")).first()[0] or 0


def run_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates of the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))


ship_with_tasks(__name__)
