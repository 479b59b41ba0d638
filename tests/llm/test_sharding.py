"""Test min-cost flow against exhaustive search, and the effect of resharding on data files."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from chartreach.llm import sharding
from chartreach.llm.min_cost_flow import solve_min_cost_flow
from chartreach.llm.sharding import Shards
from chartreach.sources.filesystem import InputError
from tests.helpers import (
    assert_same_rows,
    get_data_file_mtimes,
    group_rows,
    records,
    create_session_with_config,
    stopping_at,
)
from tests.llm.corpus import documents, generate_edge_case_documents, generate_text


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(7, [1 / 3] * 3)
    costs = rng.integers(0, 9, (3, 3))
    capacities = rng.multinomial(rng.integers(7, 10), [1 / 3] * 3)
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )

    sources = np.arange(3).repeat(supplies)
    feasible = (
        sinks
        for sinks in product(range(3), repeat=7)
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[sources, sinks].sum() for sinks in feasible
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        solve_min_cost_flow(np.array([3]), np.array([1, 1]), np.array([[0, 1]]))


def check_shard_assignment(shards, source_df):
    assignments = records(shards.placed_rows())
    assert_same_rows((row["row"] for row in assignments), records(source_df))
    assert all(
        row["size"] == len((row["row"]["text"] or "").encode()) + 1
        for row in assignments
    )
    for rows in group_rows(assignments, "shard").values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return assignments


@pytest.fixture(scope="module")
def uneven(spark, tmp_path_factory):
    """Write three skewed, multi-file shards, with two thirds of the rows in the first."""
    rng = random.Random(13)
    shard_dir = tmp_path_factory.mktemp("shards") / "old ones"
    session = create_session_with_config(
        spark, {"spark.sql.files.maxRecordsPerFile": "40"}
    )
    df = documents(
        session,
        ((doc_id, generate_text(rng, rng.randint(5, 60))) for doc_id in range(600)),
    )
    return (
        Shards.write(df, str(shard_dir), greatest(col("doc_id") % 6 - 3, lit(0))),
        df,
        shard_dir,
    )


@pytest.mark.parametrize(
    "shares", [[1] * 5, [1, 1], [1, 0, 5, 2]], ids=["more", "fewer", "unequal"]
)
def test_reshard_moves_only_surplus_and_rewrites_only_affected_files(
    uneven, tmp_path, shares
):
    old_shards, df, shard_dir = uneven
    mtimes = get_data_file_mtimes(shard_dir)
    sizes = old_shards.sizes()
    capacities = [
        int(sizes.sum()) * share // sum(shares) + bool(share) for share in shares
    ]
    old_shards.reshard(str(tmp_path), capacities)
    new_shards = Shards.load(old_shards.spark, str(tmp_path))

    assignments = check_shard_assignment(new_shards, df)
    max_row_size = max(row["size"] for row in assignments)
    assert np.abs(new_shards.sizes() - capacities).max() < max_row_size
    surplus_bytes = sum(
        max(size - capacity, 0) for size, capacity in zip(sizes, [*capacities, 0])
    )
    moved_bytes = sum(
        row["size"]
        for row in assignments
        if row["shard"] != max(row["row"]["doc_id"] % 6 - 3, 0)
    )
    assert moved_bytes == pytest.approx(surplus_bytes, abs=max_row_size)

    rewritten_bytes = sum(
        file.size for file in set(old_shards.files) - set(new_shards.files)
    )
    assert rewritten_bytes <= moved_bytes + len(capacities) * max(
        file.size for file in old_shards.files
    )
    assert get_data_file_mtimes(shard_dir) == mtimes


def test_transfer_costs_determine_surplus_destination(uneven):
    shards, _, _ = uneven
    first_size, second_size, third_size = shards.sizes().tolist()
    transfers = shards.transfers(
        [first_size - 10, second_size + 10, third_size + 10],
        lambda source, sink: (source - sink) % 3,
    )
    assert transfers.tolist() == [
        [first_size - 10, 0, 10],
        [0, second_size, 0],
        [0, 0, third_size],
    ]


def test_reshard_reuses_shards_within_capacity_and_writes_no_manifest_if_interrupted(
    uneven, tmp_path
):
    shards, _, shard_dir = uneven
    assert (
        shards.reshard(str(tmp_path / "same"), shards.sizes().tolist()).files
        == shards.files
    )
    with stopping_at(sharding, "create_json"):
        shards.reshard(str(tmp_path / "stopped"), shards.equal_capacities(4))
    assert not (tmp_path / "stopped" / sharding.MANIFEST).exists()
    with pytest.raises(InputError, match="exists already"):
        shards.reshard(str(shard_dir), shards.equal_capacities(4))


def test_reshard_balances_edge_case_and_heavily_duplicated_rows(spark, tmp_path):
    df = documents(
        spark,
        [
            *generate_edge_case_documents(long_words=2000),
            *[(7, "one and the same row " * 5)] * 900,
            (None, "no id"),
        ],
    )
    old_shards = Shards.write(df, str(tmp_path / "old"), lit(None))
    new_shards = old_shards.reshard(
        str(tmp_path / "new"), old_shards.equal_capacities(4)
    )
    sizes = Counter()
    for row in check_shard_assignment(new_shards, df):
        sizes[row["shard"]] += row["size"]
    assert max(sizes.values()) < 1.01 * min(sizes[shard] for shard in range(4))
