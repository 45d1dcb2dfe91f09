"""Near-duplicate vector detection by collision counting over random projections.

The same steps apply to every label, regardless of its size:

1. Compute a compact sketch (``collisions.py``) and the regions (``regions.py``) of each distinct vector. A collision
   window holds a fixed fraction of all vectors, so counting would be quadratic without partitioning into regions.
2. Shuffle ids and sketches, but not vectors, into *tiles*. A tile is a region, or a pair of blocks of a region that is
   too large for one task. Count the collisions of all pairs in each tile and shortlist the vectors in candidate pairs.
3. Fetch only the shortlisted vectors and compute the cosine similarity of their candidate pairs. Each task returns link
   counts and a spanning forest, never the pairs themselves.

No projection can split a large cluster of near duplicates. However, all vectors within half the threshold angle of its
centroid, its *core*, link to each other by the triangle inequality. Their link counts therefore reduce to a sum, and
they are only compared with vectors outside the core, so the work for such a cluster is linear in its size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    ifnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from helixrisk.llm.collisions import (
    CollisionSearchConfig,
    lists_to_matrix,
    pack_sketches,
    iter_candidate_pairs,
    rescale_rows,
    l2_normalize_rows,
    unpack_sketches,
)
from helixrisk.llm.groups import with_component_leaders
from helixrisk.llm.regions import (
    REGION_BITS,
    NO_CUTS,
    first_shared_region_mask,
    pack_sides,
    plan_ranges,
    regions,
    sides,
    unpack_sides,
)
from helixrisk.llm.texts import build_binary_array, flatten_binary_array
from helixrisk.llm.workers import cache_per_worker
from helixrisk.operators.components import label_local_components
from helixrisk.operators.joins import skew_safe_join
from helixrisk.staging import staged

# Maximum sample size for detecting cores and for planning each label's cuts. The search still covers every vector.
SAMPLE_ROWS = 2048
# Minimum cluster size for a core, capped at the block size. Cores affect performance only, not the resulting links.
CORE_ROWS = 2048
# Limits the number of broadcast centroids.
MAX_CORES = 256

_MIN_CORE_SAMPLES = 3
_ROUNDING_MARGIN = 1e-9
_LABEL = ["label", "dimension"]
_CORE = [*_LABEL, "core"]
_REGION = [*_LABEL, "region"]
_TILE = [*_REGION, "low", "high"]


def _is_sampled(rows: Column) -> Column:
    """Return a predicate that samples slightly more than :data:`SAMPLE_ROWS` of ``rows`` vectors by lowest digest."""
    return (col("digest")[0] / 2.0**64 + 0.5) * rows <= 1.25 * SAMPLE_ROWS


def _find_core_centroids(
    distinct_vectors: DataFrame, search: CollisionSearchConfig
) -> dict[int, np.ndarray]:
    """Estimate the unit centroids of large clusters from a sample, keyed by dimension and ordered densest first."""
    total_count = distinct_vectors.count()
    min_core_size = min(CORE_ROWS, search.block_rows)
    if total_count <= min_core_size:
        return {}
    sampled_df = (
        distinct_vectors.filter(_is_sampled(lit(total_count)))
        .orderBy("digest")
        .limit(SAMPLE_ROWS)
    )
    sample = sampled_df.select("dimension", "vector").toArrow()
    min_samples = max(_MIN_CORE_SAMPLES, min_core_size * len(sample) / total_count)
    sums: dict[int, list[np.ndarray]] = {}
    for dimension in sample["dimension"].unique().to_pylist():
        unit_vectors = l2_normalize_rows(
            lists_to_matrix(sample.filter(pc.field("dimension") == dimension)["vector"])
        )
        adjacency = unit_vectors @ unit_vectors.T >= search.threshold
        while (
            sum(map(len, sums.values())) < MAX_CORES
            and (degrees := adjacency.sum(axis=1)).max() >= min_samples
        ):
            members = np.flatnonzero(adjacency[degrees.argmax()])
            sums.setdefault(dimension, []).append(unit_vectors[members].sum(axis=0))
            adjacency[members] = adjacency[:, members] = False
    return {
        dimension: l2_normalize_rows(np.array(cluster_sums))
        for dimension, cluster_sums in sums.items()
    }


def _assign_core(distinct_vectors: DataFrame, search: CollisionSearchConfig) -> Column:
    """Return the index of the first centroid whose core contains ``vector``, or null if there is none."""
    centroids = _find_core_centroids(distinct_vectors, search)
    if not centroids:
        return lit(None).cast("bigint")
    get_centroids = cache_per_worker(distinct_vectors.sparkSession, lambda: centroids)
    half_angle_cosine = math.sqrt((1 + search.threshold) / 2) + _ROUNDING_MARGIN

    @arrow_udf("bigint")
    def find_core(vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        core_ids = np.full(len(vectors), -1)
        for dimension in get_centroids().keys() & set(dimensions.tolist()):
            rows = np.flatnonzero(dimensions == dimension)
            in_core = (
                l2_normalize_rows(lists_to_matrix(vectors.take(rows)))
                @ get_centroids()[dimension].T
                >= half_angle_cosine
            )
            core_ids[rows] = np.where(in_core.any(axis=1), in_core.argmax(axis=1), -1)
        return pa.array(core_ids, mask=core_ids < 0)

    return find_core("vector")


def _plan_label_ranges(
    distinct_vectors: DataFrame, search: CollisionSearchConfig
) -> DataFrame:
    """Compute ``passes`` and ``ranges`` for each label with more than one block of non-core vectors."""

    def plan_label(group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw")[:SAMPLE_ROWS]
        ranges = plan_ranges(
            l2_normalize_rows(lists_to_matrix(sample["vector"])),
            sample["count"][0].as_py(),
            search,
        )
        label_key = {name: sample[name][:1] for name in _LABEL}
        return pa.table(
            label_key | {"passes": [len(ranges)], "ranges": [ranges.tobytes()]}
        )

    non_core = distinct_vectors.filter("core IS NULL")
    large_labels = staged(
        non_core.groupBy(_LABEL).count().filter(col("count") > search.block_rows)
    )
    sampled_df = skew_safe_join(non_core, large_labels, _LABEL).filter(
        _is_sampled(col("count"))
    )
    samples = sampled_df.selectExpr(
        *_LABEL, "digest[0] AS draw", "vector", "count"
    ).groupBy(_LABEL)
    return staged(
        samples.applyInArrow(
            plan_label,
            f"{large_labels.select(_LABEL).schema.toDDL()}, passes bigint, ranges binary",
        )
    )


def _matrix_to_binary(rows: np.ndarray) -> pa.Array:
    return build_binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows[0].size)


def _binary_to_matrix(values: pa.ChunkedArray) -> np.ndarray:
    return flatten_binary_array(values.combine_chunks())[0].reshape(len(values), -1)


def _assign_regions(
    distinct_vectors: DataFrame, search: CollisionSearchConfig
) -> DataFrame:
    """Replace each vector with its ``sketch``, its ``sides`` in every pass and its ``regions``."""
    passthrough_cols = ["node", "copies", *_CORE]

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plan_keys = batch["kind"].to_numpy()
            for plan_key in np.unique(plan_keys):
                rows = batch.filter(plan_keys == plan_key)
                passes, range_bytes = (
                    rows[name][0].as_py() for name in ("passes", "ranges")
                )
                ranges = (
                    np.frombuffer(range_bytes).reshape(passes, 2, -1)
                    if range_bytes
                    else NO_CUTS
                )
                unit_vectors = l2_normalize_rows(lists_to_matrix(rows["vector"]))
                masks = sides(unit_vectors, ranges, search)
                region_ids, offsets = regions(masks, ranges.shape[2])
                packed_sides = pack_sides(masks, ranges.shape[2])
                new_columns = {
                    "sketch": _matrix_to_binary(
                        pack_sketches(search.sketches(unit_vectors))
                    ),
                    "sides": _matrix_to_binary(packed_sides),
                    "bytes_per_pass": np.full(len(rows), packed_sides.shape[2]),
                    "regions": pa.ListArray.from_arrays(offsets, region_ids),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in passthrough_cols} | new_columns
                )

    with_ranges = skew_safe_join(
        distinct_vectors.select(*passthrough_cols, "vector"),
        _plan_label_ranges(distinct_vectors, search),
        _LABEL,
        "left",
    )
    new_columns_ddl = (
        "sketch binary, sides binary, bytes_per_pass bigint, regions array<bigint>"
    )
    schema = (
        f"{distinct_vectors.select(passthrough_cols).schema.toDDL()}, {new_columns_ddl}"
    )
    return with_ranges.withColumn("kind", xxhash64("dimension", "ranges")).mapInArrow(
        assign_batches, schema
    )


def _find_oversized_regions(members: DataFrame, block_rows: int) -> DataFrame:
    """Return regions larger than one block, with their largest core and the block counts for that core and the rest."""
    largest_core = expr(
        "max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS main"
    )
    sizes = (
        members.groupBy(*_REGION, "core")
        .count()
        .groupBy(_REGION)
        .agg(F.sum("count").alias("rows"), largest_core)
    )
    return sizes.filter(col("rows") > block_rows).selectExpr(
        *_REGION,
        "main.core AS main_core",
        f"ceil(zeroifnull(main.count) / {block_rows}) AS core_blocks",
        f"ceil((rows - zeroifnull(main.count)) / {block_rows}) AS loose_blocks",
    )


def _assign_tiles(sketched_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) in its regions that includes its own ``block``.

    The blocks of a region's largest core are numbered last and are not paired with each other.
    """
    members = sketched_df.withColumn("region", explode("regions"))
    in_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    loose_blocks = ifnull("loose_blocks", lit(1))
    core_blocks = zeroifnull("core_blocks")
    block = when(in_core, loose_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, loose_blocks)
    )
    num_partners = when(in_core, loose_blocks).otherwise(loose_blocks + core_blocks)
    return (
        skew_safe_join(
            members,
            staged(_find_oversized_regions(members, block_rows)),
            _REGION,
            "left",
        )
        .filter(num_partners > 0)
        .select(
            *members.columns,
            block.alias("block"),
            explode(sequence(lit(0), num_partners - 1)).alias("partner"),
        )
        .selectExpr(
            "* EXCEPT (partner, regions, sides, bytes_per_pass)",
            f"substring(sides, 1, int(bytes_per_pass * (1 + shiftright(region, {REGION_BITS})))) AS sides",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _iter_tile_candidates(
    tile: pa.Table, search: CollisionSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs in batches of (left row indices, right row indices, pair mask).

    A candidate pair has enough collisions and shares neither a core nor an earlier region.
    """
    region, low, high = (tile[name][0].as_py() for name in ("region", "low", "high"))
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    if not len(high_rows):
        return
    sketches = unpack_sketches(_binary_to_matrix(tile["sketch"]), search.projections)
    masks = unpack_sides(
        _binary_to_matrix(tile["sides"]).reshape(
            len(tile), 1 + (region >> REGION_BITS), -1
        )
    )
    high_sketches = None if low == high else sketches[high_rows]
    core_ids = tile["core"].fill_null(-1).to_numpy()
    for left, right, is_candidate in iter_candidate_pairs(
        sketches[low_rows], high_sketches, search.min_collisions
    ):
        left, right = low_rows[left], high_rows[right]
        no_shared_core = (core_ids[left, None] != core_ids[right]) | (
            core_ids[right] < 0
        )
        yield left, right, is_candidate & no_shared_core & first_shared_region_mask(
            masks[left], masks[right], region
        )


def _shortlisted(tiles: DataFrame, search: CollisionSearchConfig) -> DataFrame:
    """Return the rows of each tile that appear in at least one of its candidate pairs."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left, right, pair_mask in _iter_tile_candidates(tile, search):
            is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        return tile.filter(is_candidate)

    return tiles.groupBy(_TILE).applyInArrow(filter_candidates, tiles.schema)


def _linked(tiles: DataFrame, search: CollisionSearchConfig) -> DataFrame:
    """Verify candidate pairs by cosine similarity and return one row per tile and linked ``node``.

    ``links`` counts the rows it links to within the tile, and ``root`` identifies its connected component there.
    """

    def verify_candidates(tile: pa.Table) -> pa.Table:
        vectors = rescale_rows(lists_to_matrix(tile["vector"]))
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, pair_mask in _iter_tile_candidates(tile, search):
            pair_mask &= (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= search.threshold
            )
            links[left] += pair_mask @ copies[right]
            links[right] += copies[left] @ pair_mask
            src, dst = np.nonzero(pair_mask & (roots[left, None] != roots[right]))
            roots = label_local_components(
                len(tile), roots[left[src]], roots[right[dst]]
            )[roots]
        return pa.table(
            {"node": tile["node"], "root": tile["node"].take(roots), "links": links}
        ).filter(links > 0)

    return tiles.groupBy(_TILE).applyInArrow(
        verify_candidates, "node bigint, root bigint, links bigint"
    )


def _link_core_members(sketched_df: DataFrame) -> DataFrame:
    """Link each core member to all rows of the other members, with the same output schema as :func:`_linked`."""
    members = sketched_df.filter("core IS NOT NULL").select("node", "copies", *_CORE)
    cores = members.groupBy(_CORE).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return skew_safe_join(members, cores, _CORE).selectExpr(
        "node", "root", "rows - copies AS links"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CollisionSearchConfig | None = None
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Two rows are linked if they have the same non-null ``label``, the same ``embedding`` length, and a double-precision
    cosine similarity at or above the threshold. Vectors that are null, empty or zero, or contain a null or non-finite
    component, have no links. Each row counts as a separate vector, so duplicate rows link to each other and are all
    returned. A row with a null id can link, but never supplies the component id and is not kept. Other columns are
    ignored, and empty input gives empty output.
    """
    is_valid = (
        "label IS NOT NULL AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
        " AND array_size(array_compact(vector)) = array_size(vector) AND exists(vector, x -> x != 0)"
    )
    digest = "array(xxhash64(0, label, vector), xxhash64(1, label, vector))"
    # Single-precision vectors are shuffled as is and upcast only inside the tasks.
    element_type = (
        "float"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "double"
    )
    vectors_df = embeddings.selectExpr(
        "vec_id", "label", f"cast(embedding AS array<{element_type}>) AS vector"
    ).selectExpr(
        "*",
        "array_size(vector) AS dimension",
        f"if({is_valid}, {digest}, NULL) AS digest",
    )
    distinct_vectors = staged(
        vectors_df.filter(is_valid)
        .groupBy("digest", *_LABEL)
        .agg(
            any_value("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    search = search or CollisionSearchConfig()
    sketched_df = staged(
        _assign_regions(
            distinct_vectors.withColumn("core", _assign_core(distinct_vectors, search)),
            search,
        )
    )
    candidates = staged(
        _shortlisted(
            _assign_tiles(sketched_df.drop("copies"), search.block_rows), search
        )
    )
    candidate_vectors = skew_safe_join(
        candidates, distinct_vectors.select("node", "copies", "vector"), ["node"]
    )
    links_df = staged(
        _linked(candidate_vectors, search).union(_link_core_members(sketched_df))
    )

    components = with_component_leaders(
        distinct_vectors.select("node", "digest", "first", "copies"),
        links_df.select("node", "root"),
    )
    link_totals = components.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    return skew_safe_join(
        vectors_df.select("vec_id", "digest"), link_totals, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "zeroifnull(copies - 1) + zeroifnull(links) AS n_links",
        "cast(coalesce(leader, vec_id) AS bigint) AS component_id",
        "vec_id IS NOT NULL AND vec_id = coalesce(leader, vec_id) AS kept",
    )
