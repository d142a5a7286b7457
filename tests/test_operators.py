"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hireledger.operators import admission, one_edit, skew
from hireledger.operators.admission import admit, candidate_stored_ids
from hireledger.operators.components import connected_components
from hireledger.operators.kmeans import kmeans
from hireledger.operators.one_edit import one_edit_pairs
from hireledger.operators.ordering import with_previous_max
from hireledger.operators.skew import join_group_aggregates, salted_lookup_join
from tests import hostile, plain
from tests.helpers import row_multiset, make_df, rows, settings, shuffled

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_admit_matches_sequential_inserts(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(admission, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    records = [
        (i // 7, i % 7, rng.randrange(60), rng.choice([None, "bad"]))
        for i in range(500)
    ]
    existing_ids, expected = set(range(20)), []
    for request, index, id_, reason in records:
        if reason:
            expected.append((request, index, id_, reason, "invalid"))
        elif id_ in existing_ids:
            expected.append((request, index, id_, "id already exists", "duplicate"))
        else:
            existing_ids.add(id_)
            expected.append((request, index, id_, None, "stored"))

    validated_df = make_df(
        spark, "a bigint, b int, id bigint, reason string", rng.sample(records, 500)
    )
    result_df = admit(
        validated_df, candidate_stored_ids(spark.range(20), validated_df), ["a", "b"]
    )
    assert row_multiset(result_df) == Counter(expected)


def test_range_pushdown_retains_all_matching_ids(spark):
    rng = random.Random(2)
    ids = {
        rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 64)) for _ in range(900)
    }
    ids = sorted((id_,) for id_ in ids | {hostile.LOWEST, 0, hostile.HIGHEST})
    stored_df = make_df(spark, "id bigint", ids)
    for incoming_ids in (ids, ids[::50], []):
        result_df = candidate_stored_ids(
            stored_df, make_df(spark, "id bigint", [*incoming_ids, (None,)])
        )
        assert sorted(rows(result_df)) == incoming_ids


def _max_partition_fraction(df) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_salted_joins_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id < 20000, 0, id DIV 2) AS key"
    )
    lookup_df = spark.range(15_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], "id")
        with_counts_df = join_group_aggregates(skewed_df, ["key"], "id")
        assert row_multiset(joined_df) == row_multiset(skewed_df.join(lookup_df, "key"))
        assert row_multiset(with_counts_df) == row_multiset(
            skewed_df.join(skewed_df.groupBy("key").count(), "key")
        )
        assert _max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.66
        assert (
            max(
                _max_partition_fraction(joined_df),
                _max_partition_fraction(with_counts_df),
            )
            < 0.25
        )


def test_left_join_keeps_rows_without_matching_group(spark):
    df = make_df(
        spark, "id bigint, key string", enumerate(["a", "a", "b", None, None], start=1)
    )
    sizes_df = join_group_aggregates(df, ["key"], "id", how="left").select(
        "id", "group_size"
    )
    assert dict(rows(sizes_df)) == {1: 2, 2: 2, 3: None, 4: None, 5: None}


def test_previous_max_propagates_across_blocks_of_all_sizes(spark):
    rng = random.Random(2)
    random_positions = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(1, 64) for _ in range(12)
    }
    positions = sorted({hostile.LOWEST, hostile.HIGHEST, *random_positions})
    records = [
        (position, position if rng.random() < 0.3 else None) for position in positions
    ]
    expected, previous_max = [], None
    for position, value in records:
        expected.append((position, value, previous_max))
        previous_max = previous_max if value is None else value
    result_df = with_previous_max(
        make_df(spark, "position bigint, mark bigint", records)
    )
    assert row_multiset(result_df) == Counter(expected)


@pytest.mark.parametrize("broadcast_rows", [200, 10**6])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    path_edges = [(node, node + 1) for node in range(600)]
    star_edges = [(hostile.LOWEST, node) for node in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(300)
    ]
    edges = path_edges + star_edges + random_edges + [(9000, 9000), (1, 0)]
    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    members = defaultdict(list)
    for node, component in rows(labels_df):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, plain.components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_one_edit_pairs_matches_brute_force(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aé𠮷", k=rng.randrange(7))) for _ in range(400)]
    long = "".join(rng.choices("ab", k=6000))
    texts += [
        long,
        long[1:],
        long + "a",
        long[:3000] + "é" + long[3001:],
        "b" + long + "b",
    ]
    records = [
        (id_, id_ % 2 if len(text) < 9 else 0, text) for id_, text in enumerate(texts)
    ]
    expected = Counter(
        (a[0], b[0], a[1])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and plain.is_one_edit_apart(a[2], b[2])
    )
    pairs_df = one_edit_pairs(
        make_df(spark, "id bigint, team int, text string", records), ["team"]
    )
    assert row_multiset(pairs_df) == expected


def test_one_edit_pairs_handles_very_long_strings(spark):
    texts_df = spark.range(10).selectExpr(
        "id", "0 AS team", "repeat('ab', 50000) || id AS text"
    )
    assert one_edit_pairs(texts_df, ["team"]).count() == math.comb(10, 2)


def test_one_edit_pairs_does_not_shuffle_unmatched_keys(spark):
    # 10% of strings share their first half with another in the team, but none are one edit apart.
    prefix_expr = "left(md5(string(IF(id % 20 = 1, id - 1, id))), 10)"
    texts_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id",
        "id DIV 10 AS team",
        f"{prefix_expr} || left(sha1(string(id)), 10) AS text",
    )
    assert (
        shuffled(spark, lambda: one_edit_pairs(texts_df, ["team"]))["rows"] < 2 * 20_000
    )


def test_skewed_block_is_not_shuffled_to_single_partition(spark):
    texts_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id", "IF(id % 5 = 0, 0, id) AS team", "md5(string(id)) AS text"
    )
    partitioned_df, skewed_df = one_edit._partition_by_block(
        texts_df, ["team"], fan_out=4
    )
    assert (
        partitioned_df.filter("team = 0").isEmpty()
        and _max_partition_fraction(partitioned_df) < 0.1
    )
    assert row_multiset(partitioned_df) + row_multiset(skewed_df) == row_multiset(
        texts_df
    )


@pytest.mark.parametrize("other_teams", [0, 300], ids=["crowded", "gathered"])
def test_one_edit_pairs_handles_nulls_empty_strings_and_duplicates(spark, other_teams):
    duplicates = [
        (1, 0, "abcd"),
        (1, 0, "abcd"),
        (2, 0, "abxd"),
        (2, 0, "other"),
        (3, 0, "abcd"),
    ]
    empty = [(4, 0, ""), (5, 0, "z")]
    nulls = [(None, 0, "abc"), (6, 0, None), (7, None, "abcd"), (8, None, "abce")]
    expected = Counter({(1, 2, 0): 2, (2, 3, 0): 1, (4, 5, 0): 1})
    records = duplicates + empty + nulls
    for team in range(1, other_teams + 1):
        records += [(10 * team, team, "abcd"), (10 * team + 1, team, "abd")]
        expected[10 * team, 10 * team + 1, team] = 1
    texts_df = make_df(spark, "id bigint, team int, text string", records).coalesce(2)
    assert row_multiset(one_edit_pairs(texts_df, ["team"])) == expected


def test_one_edit_pairs_handles_skewed_block_sizes(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aé𠮷", k=rng.randrange(8))) for _ in range(1500)]
    records = [(id_, id_ % 5 and id_ % 97, text) for id_, text in enumerate(texts)]
    expected = Counter(
        (a[0], b[0], a[1])
        for a, b in combinations(records, 2)
        if a[1] == b[1] and plain.is_one_edit_apart(a[2], b[2])
    )
    pairs_df = one_edit_pairs(
        make_df(spark, "id bigint, team int, text string", records), ["team"]
    )
    assert row_multiset(pairs_df) == expected


def _make_points_df(spark, profiles):
    return make_df(spark, "id bigint, profile array<double>", list(enumerate(profiles)))


def test_kmeans_finds_separated_clusters_regardless_of_partitioning(spark):
    rng = random.Random(5)
    profiles = [[100.0 * (i % 3) + rng.random(), rng.random()] for i in range(90)]
    results = [
        row_multiset(kmeans(_make_points_df(spark, profiles).repartition(n), 3))
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    assert len({(id_ % 3, cluster) for id_, _, cluster, _ in results[0]}) == 3
    assert max(distance for *_, distance in results[0]) < math.sqrt(2)


def test_kmeans_caps_cluster_count_at_distinct_profile_count(spark):
    assignments = rows(
        kmeans(_make_points_df(spark, [[1 / 3, 2 / 3]] * 5 + [[1.0, 0.0]]), 4)
    )
    assert len({cluster for _, _, cluster, _ in assignments}) == 2
    assert max(distance for *_, distance in assignments) < 1e-12
