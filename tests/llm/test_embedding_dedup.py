"""Tests for embedding deduplication by LSH collision counting, using all-pairs cosine similarity as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from helixrisk.llm import embedding_dedup, queries
from helixrisk.llm.collisions import (
    NUM_BINS,
    WINDOW_RADIUS_BINS,
    CollisionSearchConfig,
    iter_candidate_pairs,
    l2_normalize_rows,
)
from helixrisk.llm.embedding_dedup import find_near_duplicate_vectors
from helixrisk.llm.regions import (
    REGION_BITS,
    first_shared_region_mask,
    pack_sides,
    plan_ranges,
    regions,
    sides,
    unpack_sides,
)
from tests.llm.corpus import (
    sort_null_safe,
    collect_sorted,
    min_id_per_component,
    with_colliding_columns,
)
from tests.support import sample_dir, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    # The noise puts similarities on both sides of the threshold, and a third of the rows fall in the first cluster.
    points = centres[rng.integers(-20, 40, 600).clip(0)] + rng.normal(
        0, 0.14, (600, 24)
    )
    rows = [
        (i, (vector * (1 + i % 5)).tolist(), i % 2) for i, vector in enumerate(points)
    ]
    chain_rows = [
        (700 + i, [math.cos(0.15 * i), math.sin(0.15 * i)], 0) for i in range(15)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    edge_case_rows = [
        *((800 + i, vector, 0) for i, vector in enumerate(invalid_vectors)),
        *((vec_id, [3.0, 1.0, 2.0], None) for vec_id in (900, 901)),
        *((vec_id, [3.0, 1.0, 2.0], 4) for vec_id in (902, 902, 903, None)),
        (904, [3e300, 1e300, 2e300], 4),
        (905, [3e-300, 1e-300, 2e-300], 4),
        (906, [3.0, 1.0, 2.0], 5),
        (None, None, None),
    ]
    return [*rows, *chain_rows, *edge_case_rows]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    def normalize(vector: list | None, label: int | None) -> np.ndarray | None:
        if (
            label is None
            or not vector
            or None in vector
            or not any(vector)
            or not np.isfinite(vector).all()
        ):
            return None
        return np.array(vector) / math.hypot(*vector)

    unit_vectors = {
        i: normalized
        for i, (_, vector, label) in enumerate(rows)
        if (normalized := normalize(vector, label)) is not None
    }
    edges = [
        (a, b)
        for a in unit_vectors
        for b in unit_vectors
        if a != b
        and (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    component_ids = min_id_per_component(len(rows), edges, ids)
    is_representative = [
        vec_id is not None and vec_id == component_id
        for vec_id, component_id in zip(ids, component_ids, strict=True)
    ]
    return list(zip(ids, degrees, component_ids, is_representative, strict=True))


def generate_clustered_vectors(
    rng: np.random.Generator, rows: int, mean_cosine: float
) -> np.ndarray:
    """Generate unit vectors around a common direction, with pairwise cosine similarity near ``mean_cosine``."""
    noise = l2_normalize_rows(rng.normal(size=(rows, 64)))
    return l2_normalize_rows(
        math.sqrt(mean_cosine) / 8 + math.sqrt(1 - mean_cosine) * noise
    )


def generate_neighbors(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Generate one neighbor per unit vector at exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalize_rows(
        noise - np.vecdot(noise, unit_vectors)[:, None] * unit_vectors
    )


def count_collisions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left.astype(int) - right + WINDOW_RADIUS_BINS) % NUM_BINS
        <= 2 * WINDOW_RADIUS_BINS
    ).sum(axis=-1)


@pytest.fixture
def work(monkeypatch) -> list[dict]:
    """Record per-search metrics: ``rows`` and ``bytes`` sent to tiles, ``pairs`` compared, and vectors ``fetched``."""
    metrics = []
    original_shortlisted = embedding_dedup._shortlisted
    original_linked = embedding_dedup._linked

    def spy_shortlisted(tiles, search):
        tile_stats_df = tiles.groupBy("label", "region", "low", "high").agg(
            count("*").alias("rows"),
            expr("sum(length(sketch) + length(sides)) AS bytes"),
            expr("count_if(block = low) * count_if(block = high) AS pairs"),
        )
        metrics.append(
            tile_stats_df.select(
                [F.sum(name).alias(name) for name in ("rows", "bytes", "pairs")]
            )
            .first()
            .asDict()
        )
        assert "vector" not in tiles.columns
        return original_shortlisted(tiles, search)

    def spy_linked(tiles, search):
        metrics[-1]["fetched"] = tiles.count()
        return original_linked(tiles, search)

    monkeypatch.setattr(embedding_dedup, "_shortlisted", spy_shortlisted)
    monkeypatch.setattr(embedding_dedup, "_linked", spy_linked)
    return metrics


@pytest.mark.parametrize("block_rows", [2048, 64], ids=["one block", "tiles"])
def test_links_and_components_match_brute_force(spark, block_rows):
    rows = generate_vectors()
    embeddings_df = with_colliding_columns(spark.createDataFrame(rows, SCHEMA))
    result_df = find_near_duplicate_vectors(
        embeddings_df, CollisionSearchConfig(block_rows=block_rows)
    )
    assert collect_sorted(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_null_safe(reference_groups(rows))


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Consecutive float32 values whose cosines with the first axis straddle the threshold by less than float32 precision.
    slope = np.float32(math.tan(math.acos(0.98)))
    slopes = slope + np.spacing(slope) * np.arange(-4, 5, dtype=np.float32)
    rows = [(i, [1.0, value], 0) for i, value in enumerate([0.0, *slopes.tolist()])]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA.replace("double", "float"))
    )
    expected = sort_null_safe(reference_groups(rows))
    assert (
        0 < expected[0][1] < len(slopes)
        and collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_cluster_cores_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(8)
    # Two adjacent clusters, each with vectors ranging from the centre of its core to well beyond the threshold.
    centres = rng.normal(size=16) + rng.normal(0, 0.15, (2, 16))
    points = (
        centres[rng.integers(0, 2, 500)]
        + rng.normal(size=(500, 16)) * rng.uniform(0, 0.5, (500, 1)) ** 2
    )
    rows = [
        (i, vector.tolist(), int(i % 5 == 0))
        for i, vector in enumerate([*points, *points[:40]])
    ]
    rows += [(1000 + i, [1.0, i / 1000], 0) for i in range(80)]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), CollisionSearchConfig(block_rows=64)
    )
    assert collect_sorted(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_null_safe(reference_groups(rows))


def test_large_near_duplicate_cluster_avoids_self_join(spark, work):
    rng = np.random.default_rng(9)
    vectors = [*(1 + rng.normal(0, 0.02, (3000, 16))), *rng.normal(size=(20, 16))]
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), CollisionSearchConfig(block_rows=64)
    )
    assert collect_sorted(result_df, "component_id", "n_links") == [
        (0, 2999)
    ] * 3000 + [(i, 0) for i in range(3000, 3020)]
    assert work[0]["rows"] <= 2 * len(rows)


def test_search_cost_is_subquadratic_for_clustered_vectors(spark, work):
    rng = np.random.default_rng(10)
    config = CollisionSearchConfig(miss_rate=0.01, block_rows=128)
    for size in (5_000, 20_000):
        originals = generate_clustered_vectors(rng, size, 0.8)
        unit_vectors = np.concatenate(
            [originals, generate_neighbors(rng, originals[: size // 50], 0.9801)]
        )
        table = pa.table(
            {
                "vec_id": range(len(unit_vectors)),
                "embedding": list(unit_vectors),
                "label": [0] * len(unit_vectors),
            }
        )
        link_counts = (
            find_near_duplicate_vectors(spark.createDataFrame(table), config)
            .toArrow()
            .sort_by("vec_id")["n_links"]
        )
        exact_counts = np.concatenate(
            [
                (batch @ unit_vectors.T >= 0.98).sum(axis=1) - 1
                for batch in np.array_split(unit_vectors, 20)
            ]
        )
        assert (
            link_counts.to_numpy() <= exact_counts
        ).all() and link_counts.to_numpy().sum() >= 0.97 * exact_counts.sum()
    small_run, large_run = work
    assert all(large_run[name] < 7 * small_run[name] for name in ("bytes", "pairs"))
    assert (
        large_run["pairs"] < len(unit_vectors) ** 2 / 8
        and large_run["fetched"] < len(unit_vectors) / 2
    )


def test_embedding_groups_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    result_df = queries.embedding_groups(spark, data_dir)
    assert collect_sorted(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_null_safe(reference_groups(rows))


@pytest.mark.parametrize("needed", [0, 1, 4, 7])
def test_candidate_pairs_require_min_collisions(needed):
    query_sketches, stored_sketches = (
        np.random.default_rng(6).integers(-6, 6, (2, 900, 7)).astype(np.uint8)
        % NUM_BINS
    )
    for other_sketches in (stored_sketches[:700], None):
        actual = np.zeros((900, 900), int)
        for left, right, is_candidate in iter_candidate_pairs(
            query_sketches, other_sketches, needed
        ):
            actual[np.ix_(left, right)] += is_candidate
        expected = (
            count_collisions(
                query_sketches[:, None],
                query_sketches if other_sketches is None else other_sketches,
            )
            >= needed
        )
        assert np.array_equal(
            actual[:, : expected.shape[1]],
            np.triu(expected, 1) if other_sketches is None else expected,
        )
        assert not actual[:, expected.shape[1] :].any()


def test_min_collisions_meets_miss_rate_and_prunes_dissimilar_pairs():
    rng = np.random.default_rng(7)
    config = CollisionSearchConfig(miss_rate=0.02)
    unit_vectors = generate_clustered_vectors(rng, 50_000, 0)

    def measure_pass_rate(cosine: float) -> float:
        counts = count_collisions(
            config.sketches(unit_vectors),
            config.sketches(generate_neighbors(rng, unit_vectors, cosine)),
        )
        return np.mean(counts >= config.min_collisions)

    assert 0.99 <= measure_pass_rate(config.threshold) < 1
    assert measure_pass_rate(0.7) < 0.001


@pytest.mark.parametrize("usual_cosine", [0, 0.8])
def test_regions_meet_miss_rate_and_assign_each_pair_once(usual_cosine):
    rng = np.random.default_rng(11)
    config = CollisionSearchConfig(miss_rate=0.1)
    ranges = plan_ranges(
        generate_clustered_vectors(rng, 2048, usual_cosine), 10**6, config
    )
    unit_vectors = generate_clustered_vectors(rng, 1500, usual_cosine)
    masks = [
        sides(vectors, ranges, config)
        for vectors in (
            unit_vectors,
            generate_neighbors(rng, unit_vectors, config.threshold),
        )
    ]
    assignments = (regions(mask, ranges.shape[2]) for mask in masks)
    vector_regions, neighbor_regions = (
        np.split(region_ids, offsets[1:-1]) for region_ids, offsets in assignments
    )
    shared_regions = [
        np.intersect1d(*pair).tolist()
        for pair in zip(vector_regions, neighbor_regions, strict=True)
    ]
    assert 0.94 <= np.mean(list(map(bool, shared_regions))) < 1
    for i, region_ids in enumerate(shared_regions):
        mask_prefixes = (
            [mask[i : i + 1, : 1 + (region_id >> REGION_BITS)] for mask in masks]
            for region_id in region_ids
        )
        assert [
            region_id
            for region_id in region_ids
            if first_shared_region_mask(*next(mask_prefixes), region_id).all()
        ] == region_ids[:1]


def test_regions_per_vector_are_bounded_for_a_billion_vectors():
    sample = generate_clustered_vectors(np.random.default_rng(12), 2048, 0)
    config = CollisionSearchConfig()
    ranges = plan_ranges(sample, 10**9, config)
    masks = sides(sample, ranges, config)
    assert np.array_equal(unpack_sides(pack_sides(masks, ranges.shape[2])), masks)
    region_ids, _ = regions(masks, ranges.shape[2])
    regions_per_vector = len(region_ids) / len(sample)
    assert (
        regions_per_vector < 60
        and 10**9 * regions_per_vector / (len(ranges) << ranges.shape[2])
        < 2 * config.block_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
