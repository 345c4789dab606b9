"""Test that the scalable operators exactly match their brute-force all-pairs and whole-group equivalents."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.analytics.lots import link_lots_by_address
from lotledger.operators import joins, neighbors, spelling
from lotledger.operators.components import connected_components
from lotledger.operators.quantiles import exact_quantiles
from lotledger.operators.ranking import add_global_row_number, top_n_per_group
from lotledger.plans.repairs import match_address_variants
from lotledger.statements import build_statement
from tests.helpers import (
    assert_same_rows,
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    settings,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def ascii_upper(text):
    return text.encode().upper().decode()


@pytest.mark.parametrize("max_groups", [None, 10])
@pytest.mark.parametrize("weight", [None, "weight"])
def test_exact_quantiles_match_numpy(spark, weight, max_groups):
    rng = random.Random(1)
    groups = {
        None: [rng.lognormvariate(13, 1) for _ in range(2000)],
        "signed": [
            rng.choice([0.0, -0.0, rng.gauss(0, 1), rng.gauss(0, 1e-300)])
            for _ in range(501)
        ],
        "close": [1e6 + rng.random() for _ in range(300)],
        "ties": [5.0] * 100 + [7.0] * 100,
        "one": [3.0, None],
        "zeros": [None, None, None, 0.0, 0.0, -1.0, 1.0],
        "huge": [1e308, 1.7e308],
    }
    rows = [
        (key, value, rng.randint(1, 4) if weight else 1)
        for key in groups
        for value in groups[key]
    ]
    probabilities = {"least": 0.0, "p10": 0.1, "median": 0.5, "greatest": 1.0}
    df = make_df(
        spark, [*rows, ("nothing", None, 1)], "key string, value double, weight int"
    ).repartition(3)
    result = exact_quantiles(
        df,
        ["key"],
        "value",
        probabilities,
        weight=weight,
        count_as="count",
        max_groups=max_groups,
    )

    expected = []
    for key in groups:
        values = [
            value
            for row_key, value, frequency in rows
            if row_key == key and value is not None
            for _ in range(frequency)
        ]
        expected.append(
            (
                key,
                len(values),
                *map(float, np.quantile(values, list(probabilities.values()))),
            )
        )
    assert_same_rows(collect_sorted_rows(result), sort_rows(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, as_if_large, how
):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 9000
    )
    facts_df = spark.range(30_000).withColumn("key", join_key.cast("smallint"))
    lookup_df = spark.range(6000).select(
        (F.col("id") % 5000).alias("key"), F.col("id").alias("detail")
    )
    with settings(spark, NO_COALESCING):
        joined_df = joins.skew_aware_join(facts_df, lookup_df, ["key"], how)
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "key", how)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(5000).withColumn("key", F.col("id") < 2)
    expected = [(0, 2), (1, 1), *[(5000 - rank, rank) for rank in range(1, count + 1)]]
    assert collect_sorted_rows(
        top_n_per_group(df, ["key"], [F.desc("id")], count), "id", "place"
    ) == sorted(expected)


def test_global_row_number_is_consecutive_across_partitions(spark):
    with settings(spark, NO_COALESCING):
        numbered_df = add_global_row_number(
            spark.range(5000).repartition(5), [F.desc("id")], "place"
        )
    assert collect_sorted_rows(numbered_df) == [(i, 5000 - i) for i in range(5000)]


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-1000, 0), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(0, leaf) for leaf in range(1, 500)],
        (9999, 9999),
        (1, 0),
    ]
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(500)
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted(nodes) for nodes in find_connected_components(edges) if len(nodes) > 1
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_link_lots_by_address_matches_brute_force(spark, any_dir):
    first_lot_by_address, edges = {}, set()
    for sale in run_sql(any_dir, build_statement("lot_sales")).to_pylist():
        lot, address = (sale["borough"], sale["block"], sale["lot"]), ascii_upper(
            (sale["address"] or "").rstrip()
        )
        has_address_key = address and (sale["zip_code"] or 0) > 0
        edges.add(
            (
                lot,
                (
                    first_lot_by_address.setdefault((sale["zip_code"], address), lot)
                    if has_address_key
                    else lot
                ),
            )
        )
    expected = [
        (*lot, *min(site), len(site))
        for site in find_connected_components(edges)
        for lot in site
    ]
    assert max(size for *_, size in expected) > 2
    assert collect_sorted_rows(link_lots_by_address(spark, any_dir)) == sorted(expected)


@pytest.mark.parametrize("quota", [2, neighbors.CELL_QUOTA])
def test_nearest_neighbors_in_dense_and_sparse_regions(spark, monkeypatch, quota):
    monkeypatch.setattr(neighbors, "CELL_QUOTA", quota)
    rng = random.Random(4)
    points = [
        (rng.randint(-span, span), rng.randint(-span, span))
        for span in (3, 40, 3000)
        for _ in range(200)
    ]
    points += [(10_000, 0), (2**31 - 1, -(2**31))]
    query_points = [
        *rng.sample(points, 100),
        *[(x + 300, y - 400) for x, y in points[-150:-1]],
        points[-1],
    ]

    expected = []
    for x, y in set(query_points):
        ranked = sorted(
            ((x - a) ** 2 + (y - b) ** 2, target_id)
            for target_id, (a, b) in enumerate(points)
        )
        expected += [
            (x, y, target_id, distance_sq)
            for distance_sq, target_id in ranked[:4]
            if distance_sq <= 500**2
        ]
    target_rows = [(target_id, *point) for target_id, point in enumerate(points)]
    targets_df = make_df(
        spark, target_rows, "target_id int, target_x int, target_y int"
    )
    assert collect_sorted_rows(
        neighbors.find_nearest_neighbors(
            make_df(spark, query_points, "x int, y int"), targets_df, 4, 500
        )
    ) == sorted(expected)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_spelling_corrections(counts, max_distance):
    ranked = sorted(counts, key=lambda text: (-counts[text], text))
    for text in counts:
        preferred = next(
            candidate
            for candidate in ranked
            if edit_distance(text, candidate) <= max_distance
        )
        if preferred != text:
            yield text, preferred, edit_distance(text, preferred), counts[text]


@pytest.mark.parametrize(("leaders", "max_distance"), [(2, 1), (2, 4), (32, 4)])
def test_preferred_spellings_match_brute_force_beyond_top_candidates(
    spark, monkeypatch, leaders, max_distance
):
    monkeypatch.setattr(spelling, "LEADERS", leaders)
    # Synthetic test data: random strings plus deliberately corrupted copies.
    rng = random.Random(5)
    alphabet = "ABCDE É\U0001d538"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 16))) for _ in range(70)]
    for text in rng.choices(texts, k=110):
        for _ in range(rng.randint(1, 5)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    counts = {text: rng.randint(1, 3) for text in texts} | {"X" * 30: 9, "Y" * 30: 9}

    rows = [(2, "A", 99), *[(1, *entry) for entry in counts.items()]]
    df = make_df(spark, rows, "block int, spelling string, sale_count bigint")
    result = spelling.find_preferred_spellings(df, ["block"], max_distance)
    expected = sorted(find_spelling_corrections(counts, max_distance))
    assert (
        collect_sorted_rows(result, "spelling", "preferred", "distance", "sale_count")
        == expected
    )


def test_address_variants_match_brute_force(spark, any_dir):
    block_keys = {
        row_id: fields[:2]
        for row_id, *fields in collect_sorted_rows(
            run_sql(any_dir, build_statement("cast_sale_columns"))
        )
    }
    counts_by_group = defaultdict(lambda: defaultdict(int))
    for row_id, address, *_ in collect_sorted_rows(
        run_sql(any_dir, build_statement("split_addresses"))
    ):
        if (tokens := ascii_upper(address or "").split()) and None not in block_keys[
            row_id
        ]:
            counts_by_group[*block_keys[row_id], tokens[0]][" ".join(tokens)] += 1
    expected = [
        (*group[:2], *match)
        for group, counts in counts_by_group.items()
        for match in find_spelling_corrections(counts, 4)
    ]
    assert expected
    assert collect_sorted_rows(match_address_variants(spark, any_dir)) == sorted(
        expected
    )
