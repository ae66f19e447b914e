"""Tests for the Chosen Path similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    row_counts,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    table,
)
from tests.llm.plain import ascii_lower, null_last, word_ngrams, split_words
from wardlight.llm import candidates, crowds, queries
from wardlight.llm.candidates import STRIDE, spanning_roots
from wardlight.llm.chosen_path import Forest, MinHasher, compute_sketches
from wardlight.llm.components import connected_components
from wardlight.llm.frames import Workspace
from wardlight.llm.limits import BUCKET_BYTES
from wardlight.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicates,
)
from wardlight.llm.shingles import compute_shingle_sets
from wardlight.sources.tables import read_table

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_components(vertices, edges):
    """Map each vertex to the set of vertices in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def brute_force(rows, width):
    sets = []
    for words in (split_words(ascii_lower(text)) for _, text in rows):
        sets.append(set(word_ngrams(words, min(width, len(words)))) if words else set())
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    components = reference_components(range(len(rows)), edges)
    min_ids = [
        min((rows[member][0] for member in components[i]), key=null_last)
        for i in range(len(rows))
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def corpus():
    texts = [random_text(seed, 60) for seed in range(30)]
    # Pairs at and just below the threshold: 80 of 100 shingles, and 79 of 100.
    for seed in range(100, 140):
        full_text = random_text(seed, 104)
        texts += [
            full_text,
            " ".join(full_text.split()[: 84 - seed % 2]).upper().replace("É", "é"),
        ]
    # A transitive chain whose first and last texts share no shingles.
    chain_words = random_text(200, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # A large cluster of exact and near duplicates, with outliers below the similarity threshold.
    template = random_text(300, 200)
    texts += [template] * 40 + [
        replace_random_words(template, seed, 1 + seed % 7) for seed in range(120)
    ]
    # Outliers that are connected to only one other member of the cluster.
    texts += [
        replace_random_words(
            replace_random_words(template, seed, 1 + seed % 7), 1_000 + seed, 4
        )
        for seed in range(0, 120, 3)
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


def test_components_match_brute_force(spark):
    assert row_counts(
        near_duplicates(documents(spark, corpus())), *COLUMNS
    ) == brute_force(corpus(), 5)


def test_components_match_brute_force_with_deep_trees_tiling_and_shuffle_joins(
    piecemeal_spark,
):
    actual = near_duplicates(
        documents(piecemeal_spark, corpus()), SimilaritySettings(leaf_size=3)
    )
    assert row_counts(actual, *COLUMNS) == brute_force(corpus(), 5)


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert row_counts(
        queries.near_duplicate_groups(spark, small_dir), *COLUMNS
    ) == brute_force(rows, 4)


def test_keeps_one_row_per_group_and_sends_each_cluster_member_to_one_task(
    spark, monkeypatch
):
    member_counts = []
    original_connect = crowds.connect_within_cells

    def connect_spy(members, *args):
        member_counts.append(members.count())
        return original_connect(members, *args)

    monkeypatch.setattr(crowds, "connect_within_cells", connect_spy)
    cluster = [
        (seed, replace_random_words(random_text(1, 300), seed, 1))
        for seed in range(2_000)
    ]
    edge_cases = edge_case_documents()
    deduplicated = drop_near_duplicates(documents(spark, cluster + edge_cases))
    duplicates = [edge_cases[position] for position in (6, 8, 10, 11, 16, 19)]
    assert row_counts(deduplicated, "doc_id", "text", passes_through=True) == Counter(
        cluster[:1] + edge_cases
    ) - Counter(duplicates)
    assert sum(member_counts) < 1.1 * len(cluster)


def variants(n_words, n_edits, count):
    """Generate a cluster of similar texts in which few pairs reach the similarity threshold."""
    template = random_text(n_words, n_words)
    return [replace_random_words(template, seed, n_edits) for seed in range(count)]


def brute_force_components(texts):
    """Map each text index to the smallest index in its component, computing all intersections in one matrix product."""
    sets = [set(word_ngrams(text.split(), 5)) for text in texts]
    doc_freqs = Counter(shingle for shingles in sets for shingle in shingles)
    columns = {
        shingle: i
        for i, shingle in enumerate(s for s, count in doc_freqs.items() if count > 1)
    }
    incidence = np.zeros((len(sets), len(columns)), np.float32)
    sizes = np.array(list(map(len, sets)), np.float32)
    for row, shingles in zip(incidence, sets):
        row[[columns[shingle] for shingle in shingles if shingle in columns]] = 1
    labels = np.arange(len(sets))
    for i, overlaps in enumerate(incidence @ incidence.T):
        connected_labels = np.append(
            labels[100 * overlaps >= 80 * (sizes + sizes[i] - overlaps)], labels[i]
        )
        labels[np.isin(labels, connected_labels)] = connected_labels.min()
    return dict(enumerate(labels.tolist()))


def actual_components(spark, texts):
    return dict(
        near_duplicates(documents(spark, enumerate(texts)))
        .select("doc_id", "component_id")
        .collect()
    )


@pytest.mark.parametrize(("words", "edits"), [(40, 1), (200, 5)])
def test_rows_and_comparisons_scale_near_linearly_with_cluster_size(
    spark, monkeypatch, words, edits
):
    original_table = Workspace.table
    original_connect = crowds.connect_within_cells
    costs = []

    def table_spy(workspace, df):
        materialized = original_table(workspace, df)
        costs[-1]["rows"] += materialized.count()
        return materialized

    def connect_spy(members, price):
        sizes = [size for _, size in members.groupBy("cell").count().collect()]
        costs[-1].update(sets=sum(sizes), pairs=sum(size**2 for size in sizes))
        return original_connect(members, price)

    monkeypatch.setattr(Workspace, "table", table_spy)
    monkeypatch.setattr(crowds, "connect_within_cells", connect_spy)
    for texts in (variants(words, edits, 2_000), variants(words, edits, 8_000)):
        costs.append(Counter())
        assert actual_components(spark, texts) == brute_force_components(texts)
    assert all(
        costs[1][metric] < 6 * costs[0][metric] for metric in ("rows", "sets", "pairs")
    ), costs


@pytest.mark.parametrize(("words", "edits"), [(40, 1), (200, 5)])
def test_sketch_comparisons_scale_near_linearly_with_cluster_size(words, edits):
    def count_comparisons(n_docs):
        sets = compute_shingle_sets(pa.array(variants(words, edits, n_docs)), 5)
        forest = SimilaritySettings().forest(n_docs)
        pair_counts = []
        signatures = np.stack(list(map(MinHasher(0).of, sets)))
        sizes = np.array(list(map(len, sets)))
        root_assignments = np.arange(n_docs).repeat(forest.trees), np.tile(
            forest.roots(), n_docs
        )
        (rows, nodes), sketches = forest.descend(
            signatures, *root_assignments, STRIDE
        ), compute_sketches(signatures)
        _, node_sizes = np.unique(nodes, return_counts=True)
        leaf_entries = np.argsort(nodes)[
            np.repeat(node_sizes <= SimilaritySettings().leaf_size, node_sizes)
        ]

        def is_similar(left, right):
            pair_counts.append(len(left))
            return forest.may_link(
                sizes, sketches, rows[leaf_entries[left]], rows[leaf_entries[right]]
            )

        spanning_roots(nodes[leaf_entries], is_similar)
        return sum(pair_counts)

    assert count_comparisons(8_000) < 6 * count_comparisons(2_000)


def test_branching_stops_for_near_duplicates_and_continues_for_partial_overlaps(
    spark, monkeypatch
):
    member_counts = []
    original_descend = candidates._descend

    def descend_spy(members, forest):
        member_counts.append(members.count())
        return original_descend(members, forest)

    monkeypatch.setattr(candidates, "_descend", descend_spy)
    texts = variants(200, 1, 600) + [
        f"{random_text(7, 24)} {random_text(1_000 + seed, 40)}" for seed in range(900)
    ]
    actual = near_duplicates(
        documents(spark, enumerate(texts)), SimilaritySettings(leaf_size=16)
    )
    assert dict(
        actual.select("doc_id", "component_id").collect()
    ) == brute_force_components(texts)
    assert member_counts[0] == len(texts) and 0 < member_counts[1] < len(texts)


def test_spanning_roots_match_brute_force_components_within_each_node():
    rng = np.random.default_rng(0)
    nodes = np.sort(rng.geometric(0.08, 600))
    positions = rng.random(600)

    def is_similar(left, right):
        return abs(positions[left] - positions[right]) < 0.04

    pairs = (
        (a, b)
        for a, b in combinations(range(600), 2)
        if nodes[a] == nodes[b] and is_similar(a, b)
    )
    expected = [
        min(component) for component in reference_components(range(600), pairs).values()
    ]
    assert spanning_roots(nodes, is_similar).tolist() == expected


def test_multi_level_cluster_branching_preserves_components(spark, monkeypatch):
    session = spark.newSession()
    branch_calls = []
    original_branch = crowds._branch
    session.conf.set(BUCKET_BYTES.setting, 3 * 4096)
    monkeypatch.setattr(
        crowds,
        "_branch",
        lambda *args: branch_calls.append(args) or original_branch(*args),
    )
    texts = variants(100, 3, 600)
    texts += [
        replace_random_words(text, 5_000 + seed, 1 + seed % 3)
        for seed, text in enumerate(texts[:150] * 3)
    ]
    assert actual_components(session, texts) == brute_force_components(texts)
    assert len(branch_calls) > 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("depth", "recall"), [(4, 0.9), (8, 0.99), (12, 0.9)])
def test_forest_meets_target_recall_at_threshold_and_separates_dissimilar_sets(
    depth, recall
):
    rng = np.random.default_rng(depth)

    def sets_collide(n_shared: int, seed: int) -> bool:
        forest = Forest(Fraction(4, 5), depth, recall, seed)
        shingles = rng.integers(0, 2**63, 200).astype(np.uint64)
        n_exclusive = (200 - n_shared) // 2
        signatures = np.stack(
            [
                MinHasher(seed).of(subset)
                for subset in (shingles[n_exclusive:], shingles[:-n_exclusive])
            ]
        )
        set_ids, nodes = forest.descend(
            signatures,
            np.repeat([0, 1], forest.trees),
            np.tile(forest.roots(), 2),
            depth,
        )
        return bool(set(nodes[set_ids == 0]) & set(nodes[set_ids == 1]))

    assert np.mean(
        [sets_collide(160, seed) for seed in range(400)]
    ) >= recall - 2.5 * np.sqrt(recall * (1 - recall) / 400)
    assert np.mean([sets_collide(20, seed) for seed in range(100)]) <= 0.02


def test_connected_components_on_path_star_and_random_graphs(any_spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 150)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    roots = {
        vertex: min(component)
        for vertex, component in reference_components(range(400), edges).items()
    }
    with Workspace(any_spark, "test") as workspace:
        actual = connected_components(
            table(any_spark, edges, one="long", other="long"), workspace
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (vertex, root) for vertex, root in roots.items() if vertex != root
    ]
