"""Near-duplicate detection by exact Jaccard similarity of word shingles.

Documents with identical shingle sets form an equivalence class, and only one representative per
class is compared. Representatives are bucketed by neighbourhood (see ``neighbourhoods``) and size
band. Within a bucket, each build-side row (``host``) is compared with the larger probe-side rows
(``guest``). Buckets are split into tiles of bounded size, each processed by one UDF call. A tile
first receives only bitmaps, whose bit counts prune most pairs. Sorted shingle arrays are then
joined in for the members that still have a candidate, and intersected (see ``shingles``). Shingles
are compared as 64-bit hashes. There is no sampling and no cap on matches per document.

Texts are never truncated. Null texts and texts without words match nothing. Null ids sort last.
Rows with the same id and text get identical results, and only one of them is kept unless they have
no words. Other columns are ignored or passed through, regardless of name. Empty input produces
empty output.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.llm.documents import (
    with_document_key,
    select_representatives,
    with_representative,
)
from punchloom.llm.neighbourhoods import assign_neighbourhoods, summarize_sets
from punchloom.llm.shingles import Similarity, ShingleSetBlock, bitmap
from punchloom.operators.graphs import connected_components
from punchloom.operators.sieve import BloomFilter, sparse_join
from punchloom.operators.skew import join_summary
from punchloom.sources.workspace import materialize

_BUCKET_KEYS = ["leader", "band"]
# A document occupies one slot in a block per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1000
# Divisor applied to the block size where smaller blocks cause no extra row replication.
_SMALL_BLOCKS = 32
_TILE_MEMBER_COLUMNS = ["tile", "node", "label", "size", "room", "host", "guest"]


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor eagerly reads and buckets the corpus.

    ``block_size`` is the expected number of documents per block, fewer for long documents. It
    bounds task memory and never affects the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_size: int = 1000,
    ):
        self._similarity = similarity
        self._id_col = id_col
        self._block_size = block_size
        self._small_block = -(-block_size // _SMALL_BLOCKS)
        self._documents = with_document_key(docs, id_col, text_col)
        summaries = summarize_sets(self._documents, similarity)
        sets = materialize(
            summaries.withColumn("node", F.monotonically_increasing_id())
        )
        self._classes = materialize(_classes(sets))
        duplicates = self._classes.filter("node != class_node").select("node")
        members = assign_neighbourhoods(sparse_join(sets, duplicates, "node", "anti"))
        self._seats = materialize(_seats(members, similarity))
        self._arrays = materialize(self._seated_arrays())

    def groups(self) -> DataFrame:
        """Return each input row's id, ``n_shingles``, ``component_id`` and ``component_size``.

        ``component_id`` is the minimum id in the row's connected component, including its own.
        """
        return self._members().select(
            F.col("origin.id").alias(self._id_col),
            *named(
                n_shingles="size", component_id="keeper.id", component_size="group_size"
            ),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row of ``docs`` with the minimum id in each of :meth:`groups`, unchanged."""
        return select_representatives(
            self._documents, materialize(self._members().filter("group_size > 1"))
        )

    def classes(self) -> DataFrame:
        """Return each input row's id and ``class_id``, the minimum id with the same shingle set."""
        return self._classes.select(F.col("origin.id").alias(self._id_col), "class_id")

    def pairs(self) -> DataFrame:
        """Return matching pairs of :meth:`classes`: ``id_a``, ``id_b``, ``overlap``, ``jaccard``."""
        edges = self._class_links()
        for endpoint in "ab":
            ids = self._classes.select(
                *named(**{endpoint: "node", f"id_{endpoint}": "class_id"})
            )
            edges = edges.join(ids, endpoint)
        return edges.select("id_a", "id_b", "overlap", "jaccard")

    def link_counts(self) -> DataFrame:
        """Return each input row's id, ``class_id`` and ``n_links``, its count of other matching rows.

        Duplicates are counted from their class size, without enumerating their pairs.
        """
        sizes = self._classes.groupBy("class_node").agg(*named(members="count(*)"))
        directed_edges = self._class_links().selectExpr(
            "stack(2, a, b, b, a) AS (own, class_node)"
        )
        neighbours = join_summary(directed_edges, sizes, ["class_node"]).select(
            "own", "members"
        )
        counts = (
            sizes.union(neighbours)
            .groupBy("class_node")
            .agg(*named(n_links="sum(members) - 1"))
        )
        return join_summary(self._classes, counts, ["class_node"]).select(
            F.col("origin.id").alias(self._id_col), "class_id", "n_links"
        )

    def _seated_arrays(self) -> DataFrame:
        """Compute the sorted ``shingles`` and ``bitmap`` of each ``node`` assigned to a bucket."""
        similarity = self._similarity

        @F.arrow_udf("shingles binary, bitmap binary")
        def compute_arrays(texts: pa.Array) -> pa.Array:
            sets = (similarity.shingles(text.as_py()) for text in texts)
            rows = [
                (shingles.tobytes(), bitmap(shingles).tobytes()) for shingles in sets
            ]
            return pa.array(
                rows, pa.struct({"shingles": pa.binary(), "bitmap": pa.binary()})
            )

        assigned = self._classes.join(self._seats, "node", "semi").select(
            "origin", "node"
        )
        texts = self._documents.select("origin", F.col("text").cast("binary"))
        texts = (
            BloomFilter(assigned, "origin").passing(texts).dropDuplicates(["origin"])
        )
        hashed = texts.join(assigned, "origin").select(
            "node", compute_arrays("text").alias("arrays")
        )
        return hashed.select("node", "arrays.*")

    def _class_links(self) -> DataFrame:
        """Return the distinct edges between class representatives, as nodes ``a`` and ``b``."""
        tiles = self._grids(
            self._seats.withColumn("label", F.col("node")), ("host", "true")
        )
        edges = self._compare(
            tiles, _all_edges, "a long, b long, overlap long, jaccard double"
        )
        return edges.distinct()

    def _members(self) -> DataFrame:
        """Return every row with its component's representative in ``keeper``.

        The first pass compares rows within small blocks, which connects most of a large cluster of
        near duplicates. The second pass compares across blocks, but only for rows outside their
        bucket's largest component. Such a cluster therefore takes linear time, provided the first
        pass leaves few of its members unconnected.
        """
        num_blocks = f"ceil(places / {self._small_block})"
        hashed_block = f"array(pmod(xxhash64(node, leader), {num_blocks}))"
        # Replicate the anchor to every block of its bucket to connect components across blocks.
        block = f"explode(if(node = anchor, sequence(0L, {num_blocks} - 1), {hashed_block}))"
        tiles = self._seats.withColumns(expr_columns(block=block)).withColumns(
            expr_columns(
                tile="xxhash64(leader, band, block)", label="node", guest="true"
            )
        )
        roots = connected_components(self._connect(tiles))

        multi_block = self._seats.filter(f"places > {self._small_block}")
        if not multi_block.isEmpty():
            multi_block = materialize(
                _flag_outside_largest_component(
                    materialize(_with_component_label(multi_block, roots, "node"))
                )
            )
            if not multi_block.filter("outside").isEmpty():
                predicates = ("host AND outside", "true"), (
                    "host AND NOT outside",
                    "outside",
                )
                roots = connected_components(
                    self._connect(self._grids(multi_block, *predicates)).union(roots)
                )
        return with_representative(
            _with_component_label(self._classes, roots, "class_node"), ["label"]
        )

    def _grids(self, assignments: DataFrame, *predicates: tuple[str, str]) -> DataFrame:
        """Tile each bucket's cross product of rows for each pair of (build, probe) predicates."""
        stack_args = ", ".join(
            f"{grid}, true, {build_filter}, {grid}, false, {probe_filter}"
            for grid, (build_filter, probe_filter) in enumerate(predicates)
        )
        assignments = assignments.selectExpr(
            "*", f"stack({2 * len(predicates)}, {stack_args}) AS (grid, hosting, plays)"
        )
        assignments = assignments.filter("plays").withColumns(
            expr_columns(host="hosting", guest="NOT hosting")
        )
        sizes = assignments.groupBy(*_BUCKET_KEYS, "grid").agg(
            *named(
                hosts="sum(if(host, own_places, 0))",
                guests="sum(if(guest, own_places, 0))",
            )
        )
        # Sizing blocks to the grid's shorter side keeps row replication low.
        tile_side = (
            f"greatest(least(hosts, guests, {self._block_size}), {self._small_block})"
        )
        return (
            join_summary(
                assignments,
                sizes.filter("hosts > 0 AND guests > 0"),
                [*_BUCKET_KEYS, "grid"],
            )
            .withColumns(
                expr_columns(
                    rows=f"ceil(hosts / {tile_side})",
                    columns=f"ceil(guests / {tile_side})",
                )
            )
            .withColumns(
                expr_columns(own="pmod(xxhash64(node), if(host, rows, columns))")
            )
            .withColumns(
                expr_columns(other="explode(sequence(0L, if(host, columns, rows) - 1))")
            )
            .withColumns(
                expr_columns(place="if(host, array(own, other), array(other, own))")
            )
            .withColumns(expr_columns(tile="xxhash64(leader, band, grid, place)"))
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return self._compare(tiles, _spanning_edges, "node long, root long")

    def _compare(
        self, tiles: DataFrame, find_edges: Callable, schema: str
    ) -> DataFrame:
        """Prefilter each ``tile`` by bitmap, then join in the shingles and apply ``find_edges``."""
        similarity = self._similarity
        assignments = tiles.select(_TILE_MEMBER_COLUMNS)
        with_bitmaps = assignments.join(self._arrays.drop("shingles"), "node").groupBy(
            "tile"
        )
        candidates = with_bitmaps.applyInArrow(
            lambda tile: _members_with_candidates(tile, similarity), assignments.schema
        )
        members = candidates.join(self._arrays, "node").groupBy("tile")
        return members.applyInArrow(lambda tile: find_edges(tile, similarity), schema)


def _classes(sets: DataFrame) -> DataFrame:
    """Assign each row the ``class_node`` and ``class_id`` of the first row with the same set."""
    representatives = sets.groupBy("set_hash").agg(
        *named(first="min(struct(origin, node))")
    )
    rows = sets.select("origin", "node", "size", "set_hash")
    # Empty sets match nothing. Give each a unique join key to avoid skew on the null key.
    rows = rows.withColumns(
        expr_columns(set_hash="coalesce(set_hash, binary(string(node)))")
    )
    return join_summary(rows, representatives, ["set_hash"], "left").select(
        *("origin", "node", "size"),
        *named(
            class_node="coalesce(first.node, node)",
            class_id="coalesce(first.origin, origin).id",
        ),
    )


def _seats(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each member to its band's bucket and, on the probe side only, to the band below.

    ``anchor`` is a bucket's smallest build-side row. Members whose maximum overlap (``room``) is
    too low to match even a set of that size are dropped, as are single-member buckets. ``places``
    is the bucket's total slot count.
    """
    bands = "stack(2, band, host, band - 1, false) AS (band, host)"
    assignments = materialize(
        members.selectExpr("node", "leader", "size", "room", bands)
    )
    anchors = (
        assignments.filter("host")
        .groupBy(*_BUCKET_KEYS)
        .agg(*named(anchor="min((size, node))"))
    )
    can_match = similarity.links(F.col("room"), F.expr("size + anchor.size"))
    assignments = join_summary(assignments, anchors, _BUCKET_KEYS).filter(
        F.expr("(size, node) >= anchor") & can_match
    )
    slot_count = f"ceil(size / {_SHINGLES_PER_SLOT})"
    assignments = assignments.withColumns(
        expr_columns(anchor="anchor.node", own_places=slot_count)
    )
    buckets = assignments.groupBy(*_BUCKET_KEYS).agg(
        *named(members="count(*)", places="sum(own_places)")
    )
    return join_summary(assignments, buckets.filter("members > 1"), _BUCKET_KEYS)


def _flag_outside_largest_component(assignments: DataFrame) -> DataFrame:
    """Add ``outside``: whether a row's ``label`` differs from its bucket's largest component."""
    component_sizes = assignments.groupBy(*_BUCKET_KEYS, "label").agg(
        *named(held="sum(own_places)")
    )
    largest = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        *named(largest="max((held, label)).label")
    )
    return join_summary(assignments, largest, _BUCKET_KEYS).withColumns(
        expr_columns(outside="label != largest")
    )


def _with_component_label(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add ``label``, the component root of the node in ``node_col``."""
    with_roots = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return with_roots.withColumn("label", F.coalesce("root", node_col)).drop("root")


def _build_tile(
    members: pa.Table, similarity: Similarity
) -> tuple[pa.Table, ShingleSetBlock]:
    """Return the members sorted by ascending set size, and their sets in the same order."""
    members = members.sort_by([(key, "ascending") for key in ("size", "node", "host")])
    arrays = (
        [np.frombuffer(content, np.uint64) for content in members[name].to_pylist()]
        for name in ("bitmap", "shingles")
        if name in members.column_names
    )
    sizes = members["size"].to_numpy()
    max_overlaps = members["room"].to_numpy()
    return members, ShingleSetBlock(similarity, sizes, max_overlaps, *arrays)


def _pairs_to_compare(members: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each probe-side row with those of the build-side rows preceding it."""
    build_rows, probe_rows = (
        np.flatnonzero(members[role].to_numpy()) for role in ("host", "guest")
    )
    preceding_counts = np.searchsorted(build_rows, probe_rows)
    return (
        (probe, build_rows[:count])
        for probe, count in zip(probe_rows, preceding_counts)
        if count
    )


def _members_with_candidates(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Keep the members that have a candidate match with a different component label."""
    members, tile = _build_tile(members, similarity)
    labels = members["label"].to_numpy()
    has_candidate = np.zeros(members.num_rows, bool)
    for probe, build_rows in _pairs_to_compare(members):
        candidates = tile.candidates(
            probe, build_rows[labels[build_rows] != labels[probe]]
        )
        has_candidate[candidates] = True
        has_candidate[probe] |= candidates.size > 0
    return members.select(_TILE_MEMBER_COLUMNS).filter(has_candidate)


def _all_edges(members: pa.Table, similarity: Similarity) -> pa.Table:
    members, tile = _build_tile(members, similarity)
    nodes = members["node"].to_numpy()
    edges = [
        (neighbour, probe, overlap)
        for probe, build_rows in _pairs_to_compare(members)
        for neighbour, overlap in tile.links(probe, tile.candidates(probe, build_rows))
    ]
    a, b, overlap = np.array(edges, np.int64).reshape(-1, 3).T
    jaccard = overlap / (tile.sizes[a] + tile.sizes[b] - overlap)
    return pa.table(
        {"a": nodes[a], "b": nodes[b], "overlap": overlap, "jaccard": jaccard}
    )


def _spanning_edges(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Return at most one edge per member to span the tile's components, skipping connected pairs.

    Candidates are verified in batches of increasing size. In a cluster of near duplicates, a
    member's first match connects it to all the others, costing about one intersection per member.
    """
    members, tile = _build_tile(members, similarity)
    labels = members["label"].to_numpy()
    roots = labels.copy()
    for probe, build_rows in _pairs_to_compare(members):
        pending = tile.candidates(probe, build_rows[roots[build_rows] != roots[probe]])
        batch_size = 1
        while pending.size:
            for neighbour, _ in tile.links(probe, pending[:batch_size]):
                low, high = sorted((roots[probe], roots[neighbour]))
                roots[roots == high] = low
            remaining = pending[batch_size:]
            pending = remaining[roots[remaining] != roots[probe]]
            batch_size = 8 * batch_size
    changed = roots != labels
    return pa.table({"node": labels[changed], "root": roots[changed]})
