import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.functions.arrays import to_list_array
from sluicebox.operators.blocks import map_batches, map_block_pairs
from sluicebox.operators.trees import grove
from sluicebox.operators.trees.coded_rows import BinnedRows
from sluicebox.operators.trees.crown import route_to_bundles
from sluicebox.operators.trees.forest import Forest
from sluicebox.operators.trees.grove import unpack_subtrees
from sluicebox.operators.trees.growth import TreeBuilder
from sluicebox.operators.trees.histograms import NodeSamples
from sluicebox.operators.trees.nodes import LEAF, NODE_SCHEMA, Nodes, find_leaves
from sluicebox.operators.trees.settings import ForestSettings
from sluicebox.sources.tables import read_stored_table, write_table
from tests.comparing import collect_sorted_rows
from tests.plain_forest import predict_with_reference_forest

RECORDS_SCHEMA = "record_id INT, features ARRAY<DOUBLE>, is_positive BOOLEAN"
SMALL_FOREST = ForestSettings(
    n_estimators=4, bootstrap=True, max_features="sqrt", max_depth=7, min_samples_leaf=2
)

_rng = np.random.default_rng(6)
# The last feature is constant, and all points with a high first feature are positive.
POINTS = _rng.integers(0, [9, 6, 2, 2, 1], size=(400, 5)).astype(float)
LABELS = (POINTS[:, 0] > 5) | (POINTS[:, 1] * POINTS[:, 2] + _rng.normal(size=400) > 2)


@pytest.fixture(scope="module")
def records(table):
    return table(RECORDS_SCHEMA, zip(range(len(POINTS)), POINTS, LABELS.tolist()))


@pytest.fixture(scope="module")
def forest(records):
    return Forest.fit(records, SMALL_FOREST)


@pytest.fixture(scope="module")
def forest_with_crown(records):
    """Fit the same forest with per-task row limits low enough to force distributed training of the top levels."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("sluicebox.operators.trees.grove.ROWS_PER_BRANCH", 40)
        patch.setattr("sluicebox.operators.trees.grove.ROWS_PER_BUNDLE", 130)
        return Forest.fit(records, SMALL_FOREST)


@pytest.fixture(scope="module")
def noisy_records(spark):
    """Return records whose labels are independent of the features, so that trees grow large."""
    features = (
        "array(double(id % 20), double(id DIV 20 % 20), double(id DIV 400)) AS features"
    )
    return spark.range(8_000).selectExpr(
        "int(id) AS record_id", features, "xxhash64(id) > 0 AS is_positive"
    )


@pytest.fixture(scope="module")
def large_forest(noisy_records):
    """Fit a forest with many subtrees, each a small fraction of the model, as on a large table."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(grove, "ROWS_PER_BRANCH", 8_000)
        return Forest.fit(
            noisy_records,
            ForestSettings(n_estimators=24, bootstrap=True, max_features="sqrt"),
        )


def collect_tree_nodes(forest: Forest) -> Nodes:
    return forest.grove.crowns[0].graft(
        unpack_subtrees(forest.grove.branches.toArrow())
    )


def predict_probabilities(forest: Forest, records) -> list[float]:
    return [
        probability
        for _, probability in collect_sorted_rows(
            forest.predict(records).select("record_id", "p_positive")
        )
    ]


def compute_weighted_gini(labels: np.ndarray) -> float:
    return 2 * labels.sum() * (1 - labels.mean())


def compute_conditional_expectation(
    nodes: Nodes, node: int, point: np.ndarray, known_features: set[int]
) -> float:
    if nodes.feature[node] == LEAF:
        return nodes.positives[node] / nodes.rows[node]
    left = nodes.left[node]
    if nodes.feature[node] in known_features:
        return compute_conditional_expectation(
            nodes,
            left + (point[nodes.feature[node]] > nodes.threshold[node]),
            point,
            known_features,
        )
    return (
        sum(
            nodes.rows[child]
            * compute_conditional_expectation(nodes, child, point, known_features)
            for child in (left, left + 1)
        )
        / nodes.rows[node]
    )


def test_splits_minimize_gini_and_importances_match_normalized_gains(records):
    tree = Forest.fit(records, ForestSettings(min_samples_split=12, min_samples_leaf=4))
    nodes = collect_tree_nodes(tree)
    gains = np.zeros(5)
    stack = [(0, POINTS, LABELS)]
    while stack:
        node, points, labels = stack.pop()
        assert (nodes.rows[node], nodes.positives[node]) == (len(labels), labels.sum())
        candidate_splits = [
            values <= threshold for values in points.T for threshold in set(values)
        ]
        valid_splits = [
            left for left in candidate_splits if 4 <= left.sum() <= len(left) - 4
        ]
        impurities = [
            compute_weighted_gini(labels[left]) + compute_weighted_gini(labels[~left])
            for left in valid_splits
        ]
        assert (nodes.feature[node] == LEAF) == (
            len(labels) < 12 or not compute_weighted_gini(labels) or not impurities
        )
        if nodes.feature[node] != LEAF:
            values = points[:, nodes.feature[node]]
            left = values <= nodes.threshold[node]
            assert compute_weighted_gini(labels[left]) + compute_weighted_gini(
                labels[~left]
            ) == pytest.approx(min(impurities))
            assert (
                nodes.threshold[node] == (values[left].max() + values[~left].min()) / 2
            )
            gains[nodes.feature[node]] += compute_weighted_gini(labels) - min(
                impurities
            )
            for child_offset, mask in enumerate((left, ~left)):
                stack.append(
                    (nodes.left[node] + child_offset, points[mask], labels[mask])
                )
    assert dict(tree.importances().collect()) == pytest.approx(
        dict(enumerate(gains[:4] / gains.sum()))
    )


def test_unpruned_tree_has_no_depth_limit(table):
    alternating_df = table(
        RECORDS_SCHEMA, [(i, [float(i)], i % 2 == 0) for i in range(100)]
    )
    assert (
        predict_probabilities(
            Forest.fit(alternating_df, ForestSettings()), alternating_df
        )
        == [1.0, 0.0] * 50
    )


def test_distributed_top_level_training_matches_single_task_training(
    spark, records, forest, forest_with_crown, tmp_path
):
    assert len(forest_with_crown.grove.crowns[0].left) > 5 * SMALL_FOREST.n_estimators
    forest_with_crown.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert predict_probabilities(loaded, records) == predict_probabilities(
        forest, records
    )
    assert dict(loaded.importances().collect()) == pytest.approx(
        dict(forest.importances().collect())
    )


def test_tree_trained_in_small_tasks_fits_all_training_rows(table, monkeypatch):
    monkeypatch.setattr("sluicebox.operators.trees.grove.ROWS_PER_BRANCH", 60)
    monkeypatch.setattr("sluicebox.operators.trees.grove.POINTS_PER_TASK", 60)
    monkeypatch.setattr("sluicebox.operators.trees.grove.NODES_PER_TASK", 10)
    monkeypatch.setattr("sluicebox.operators.trees.cuts.VALUES_PER_STRETCH", 150)
    points = np.random.default_rng(7).normal(size=(600, 2))
    labels = (np.sin(3 * points[:, 0]) > points[:, 1] / 4).tolist()
    records = table(RECORDS_SCHEMA, zip(range(600), points, labels))
    assert (
        predict_probabilities(Forest.fit(records, ForestSettings()), records) == labels
    )


def test_finds_best_split_for_high_cardinality_feature_on_large_table(
    spark, monkeypatch
):
    monkeypatch.setattr("sluicebox.operators.trees.cuts.VALUES_PER_STRETCH", 17_000)
    values = np.arange(120_001)
    labels = (values > 50_199) ^ (values * values % 1_009 < 300)
    columns = (
        "array(double(id)) AS features",
        "(id > 50199) != (id * id % 1009 < 300) AS is_positive",
    )
    stump = collect_tree_nodes(
        Forest.fit(
            spark.range(len(values)).selectExpr(*columns), ForestSettings(max_depth=1)
        )
    )
    left_positives = np.cumsum(labels)[:-1]
    right_positives = labels.sum() - np.cumsum(labels)[:-1]
    impurities = left_positives * (
        1 - left_positives / values[1:]
    ) + right_positives * (1 - right_positives / values[:0:-1])
    assert stump.threshold[0] == impurities.argmin() + 0.5


def test_no_task_receives_the_full_table(records, forest):
    routed = route_to_bundles(records, forest.grove.crowns, forest.grove.bundles)
    assert max(size for _, size in routed.groupBy("bundle").count().collect()) < len(
        POINTS
    )


def test_reaching_top_level_node_limit_does_not_change_predictions(
    records, forest, monkeypatch
):
    monkeypatch.setattr("sluicebox.operators.trees.grove.ROWS_PER_BRANCH", 5)
    monkeypatch.setattr("sluicebox.operators.trees.crown.CROWN_NODES", 20)
    assert predict_probabilities(
        Forest.fit(records, SMALL_FOREST), records
    ) == predict_probabilities(forest, records)


def test_forest_agrees_with_reference_implementation(records):
    settings = replace(SMALL_FOREST, n_estimators=150)
    actual = np.array(predict_probabilities(Forest.fit(records, settings), records))
    expected = predict_with_reference_forest(POINTS, LABELS, POINTS, settings)
    assert (
        np.abs(actual - expected).mean() < 0.03
        and ((actual >= 0.5) == (expected >= 0.5)).mean() > 0.95
    )


def make_encoded_rows(
    points: np.ndarray, labels: np.ndarray, row_ids: np.ndarray
) -> BinnedRows:
    metadata_columns = {
        "row_hash": row_ids * -(2**40),
        "copies": row_ids % 3 + 1,
        "fold": row_ids % 5,
    }
    return BinnedRows.of(
        pa.table(
            {
                "features": to_list_array(points[row_ids]),
                "is_positive": labels[row_ids],
                **metadata_columns,
            }
        )
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_binned_row_packing_is_lossless_and_compact():
    rng = np.random.default_rng(8)
    row_ids = np.arange(100_000)
    points = np.column_stack([row_ids // 900 / 7, rng.random((len(row_ids), 29)) < 0.2])
    labels = rng.random(len(row_ids)) < 0.3
    column_names = ["row_count", "bin_counts", "bin_values", "content"]
    packed = pa.concat_tables(
        pa.table(make_encoded_rows(points, labels, chunk_ids).pack(), column_names)
        for chunk_ids in np.split(row_ids, 50)
    )
    rows, peak_bytes = measure_peak_memory(lambda: BinnedRows.unpack(packed))
    expected = make_encoded_rows(points, labels, row_ids)
    assert all(
        map(
            np.array_equal,
            [*rows.bins.values, *rows[1:]],
            [*expected.bins.values, *expected[1:]],
        )
    )
    assert packed.nbytes < points.nbytes / 10 and peak_bytes < points.nbytes / 3


def test_subtree_training_avoids_dense_histograms_for_many_nodes_and_values():
    rng = np.random.default_rng(9)
    row_ids = np.arange(40_000)
    points = rng.normal(size=(len(row_ids), 2))
    labels = rng.random(len(row_ids)) < 0.5
    rows = make_encoded_rows(points, labels, row_ids)
    builder = TreeBuilder.start(ForestSettings(n_estimators=200))
    samples = NodeSamples(row_ids, row_ids % 200, np.ones(len(row_ids)))
    _, peak_bytes = measure_peak_memory(
        lambda: builder.finish(samples, rows.codes, rows.bins)
    )
    assert peak_bytes < 100e6
    nodes = builder.nodes()
    for tree in (0, 199):
        [leaves] = find_leaves(nodes, points[tree::200].copy(), np.array([tree]))
        assert np.array_equal(nodes.shares()[leaves], labels[tree::200])


@pytest.mark.parametrize("nodes_per_task", [30, 10_000])
def test_predict_shuffles_points_in_batches_and_each_subtree_once(
    records, forest, forest_with_crown, monkeypatch, nodes_per_task
):
    expected = predict_probabilities(forest, records)
    input_counts = []

    def spy_map_block_pairs(points, subtrees, *args):
        input_counts.append((points.count(), subtrees.count()))
        return map_block_pairs(points, subtrees, *args)

    monkeypatch.setattr(grove, "map_block_pairs", spy_map_block_pairs)
    monkeypatch.setattr(grove, "NODES_PER_TASK", nodes_per_task)
    monkeypatch.setattr(grove, "POINTS_PER_TASK", 20)
    assert predict_probabilities(forest_with_crown, records) == expected
    [(num_point_batches, num_subtrees)] = input_counts
    assert (
        num_point_batches < len(POINTS) / 4
        and num_subtrees == forest_with_crown.grove.branches.count()
    )


def test_task_attaches_subtrees_in_small_batches(
    records, forest, forest_with_crown, monkeypatch
):
    expected, [top_nodes] = (
        predict_probabilities(forest, records),
        forest_with_crown.grove.crowns,
    )
    subtrees = unpack_subtrees(forest_with_crown.grove.branches.toArrow())
    attached_node_counts = []

    def make_leaf_counter(nodes: Nodes, roots: np.ndarray):
        attached_node_counts.append(len(nodes.left) - len(top_nodes.left))
        return lambda points: (nodes.rows[find_leaves(nodes, points, roots)] > 0).sum(
            axis=0
        )

    assert set(
        grove.visit_in_batches(top_nodes, subtrees, make_leaf_counter, 1, POINTS)
    ) == {SMALL_FOREST.n_estimators}
    assert max(attached_node_counts) < sum(attached_node_counts) / 2
    monkeypatch.setattr(grove, "NODES_AT_ONCE", 1)
    assert predict_probabilities(forest_with_crown, records) == expected


def test_gains_are_pre_aggregated_by_tree_and_feature(forest, monkeypatch):
    output_dfs = []

    def spy_map_batches(*args):
        output_dfs.append(map_batches(*args))
        return output_dfs[-1]

    monkeypatch.setattr("sluicebox.operators.trees.forest.map_batches", spy_map_batches)
    assert sum(
        importance for _, importance in forest.importances().collect()
    ) == pytest.approx(1)
    node_groups = [
        *forest.grove.crowns,
        *(nodes for _, nodes in unpack_subtrees(forest.grove.branches.toArrow())),
    ]
    splits = [
        [pair for pair in zip(nodes.tree, nodes.feature) if pair[1] != LEAF]
        for nodes in node_groups
    ]
    assert (
        output_dfs[0].count()
        == sum(len(set(group_splits)) for group_splits in splits)
        < sum(map(len, splits))
    )


def test_saved_forest_is_read_in_compact_form(
    spark, noisy_records, large_forest, tmp_path
):
    large_forest.save(spark, str(tmp_path))
    stored_subtrees = read_stored_table(spark, f"{tmp_path}/branches").toArrow()
    assert (
        stored_subtrees.nbytes
        < sum(values.nbytes for values in collect_tree_nodes(large_forest)) / 3
    )
    assert predict_probabilities(
        Forest.load(spark, str(tmp_path)), noisy_records
    ) == predict_probabilities(large_forest, noisy_records)


def test_loads_forest_saved_in_legacy_node_list_format(
    spark, table, records, forest, tmp_path
):
    forest.save(spark, str(tmp_path))
    packed_subtrees = forest.grove.branches.toArrow()
    subtrees = zip(
        packed_subtrees["bundle"].to_pylist(), unpack_subtrees(packed_subtrees)
    )
    rows = [
        (bundle_id, 0, root_ids, *nodes) for bundle_id, (root_ids, nodes) in subtrees
    ]
    write_table(
        table(f"bundle INT, forest INT, stems ARRAY<INT>, {NODE_SCHEMA}", rows),
        f"{tmp_path}/branches",
    )
    assert predict_probabilities(
        Forest.load(spark, str(tmp_path)), records
    ) == predict_probabilities(forest, records)


def capture_forest_task(monkeypatch, job):
    """Run `job` on a simulated single-core cluster and return its forest traversal function, points and subtrees."""
    calls = []
    monkeypatch.setattr(grove, "core_count", lambda _: 1)
    monkeypatch.setattr("sluicebox.operators.blocks.core_count", lambda _: 1)
    monkeypatch.setattr(
        grove,
        "map_block_pairs",
        lambda *args: calls.append(args) or map_block_pairs(*args),
    )
    job()
    points, subtrees, num_blocks, task_func, _ = calls[0]
    assert num_blocks == 1
    return task_func, points.toArrow(), subtrees.toArrow()


def test_scoring_task_does_not_unpack_all_nodes_at_once(
    noisy_records, large_forest, monkeypatch
):
    monkeypatch.setattr(grove, "NODES_AT_ONCE", 2_000)
    task_func, points, subtrees = capture_forest_task(
        monkeypatch, lambda: large_forest.predict(noisy_records.limit(50))
    )
    _, peak_bytes = measure_peak_memory(lambda: list(task_func(points, subtrees)))
    assert (
        subtrees.nbytes + peak_bytes
        < sum(values.nbytes for values in collect_tree_nodes(large_forest)) / 2
    )
