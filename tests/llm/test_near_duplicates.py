from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tests.building import collect_row_counts, create_df
from tests.llm.corpora import (
    Prose,
    ascii_lower,
    by_id,
    create_documents_df,
    simhash,
    brute_force_components,
    split_on_whitespace,
)
from tillhouse.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tillhouse.llm.pigeonhole import (
    PROBE_COST,
    ProbePlanner,
    bit_cooccurrence,
    count_histogram_bins,
    iter_histogram_bins,
    partition_correlated_bits,
    part_count,
)


def generate_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate random fingerprints, most within a few bits of an earlier one and about a third near the first."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            (fingerprints[0] if rng.random() < 1 / 3 else rng.choice(fingerprints))
            ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def build_prober(fingerprints: np.ndarray, num_parts: int) -> ProbePlanner:
    parts = partition_correlated_bits(
        bit_cooccurrence(fingerprints), len(fingerprints), num_parts
    )
    all_bins = np.concatenate(
        [bins for _, bins in iter_histogram_bins(fingerprints, parts)]
    )
    return ProbePlanner(
        parts, np.bincount(all_bins, minlength=count_histogram_bins(parts)), 4
    )


def test_correlated_bits_are_assigned_to_the_same_part():
    fingerprints = np.random.default_rng(1).integers(0, 2**63, 3000)
    correlated_mask = sum(1 << bit for bit in range(0, 60, 4))
    fingerprints = (
        fingerprints & ~correlated_mask | (fingerprints >> 1 & 1) * correlated_mask
    )
    parts = partition_correlated_bits(
        bit_cooccurrence(fingerprints), len(fingerprints), 4
    )
    assert sorted(parts[0]) == [0, 1, *range(4, 60, 4)]
    assert sorted(bit for part in parts for bit in part) == list(range(64))


@pytest.mark.parametrize("count", [2, 3, 4])
def test_thresholds_minimize_cost_under_pigeonhole_constraint(count):
    fingerprints = generate_clustered_fingerprints(2, 30_000)
    planner = build_prober(fingerprints, count)
    queries = fingerprints[::300]
    costs = planner.costs(queries)
    thresholds = planner.thresholds(queries)
    assert (thresholds.sum(axis=0) == 4 - count + 1).all() and len(
        {tuple(column) for column in thresholds.T}
    ) > 1
    allocations = [
        budgets for budgets in product(range(6), repeat=count) if sum(budgets) == 5
    ]
    min_costs = np.min(
        [
            sum(costs[part, budget] for part, budget in enumerate(budgets))
            for budgets in allocations
        ],
        axis=0,
    )
    assert np.take_along_axis(costs, thresholds[:, None] + 1, axis=1).sum(
        axis=(0, 1)
    ) == pytest.approx(min_costs)


def test_candidate_counts_are_exact_for_single_segment_parts():
    fingerprints = generate_clustered_fingerprints(3, 2000)
    planner = build_prober(fingerprints, 4)
    for mask, cost in zip(planner.masks, planner.costs(fingerprints[:50])):
        distances = np.bitwise_count(
            ((fingerprints[:50, None] ^ fingerprints) & mask).view(np.uint64)
        )
        assert cost[2] - 17 * PROBE_COST == pytest.approx(
            (distances <= 1).sum(axis=1), abs=0.01
        )


def test_part_count_decreases_with_corpus_size():
    assert [part_count(n, 4) for n in (10**5, 10**8, 10**11)] == [4, 3, 2]


@pytest.mark.parametrize(
    ("count", "max_bits"), [(2, 4), (3, 4), (4, 4), (2, 0), (5, 6)]
)
def test_connected_components_match_brute_force(spark, monkeypatch, count, max_bits):
    monkeypatch.setattr("tillhouse.llm.near_duplicates.part_count", lambda *_: count)
    monkeypatch.setattr("tillhouse.llm.near_duplicates.FINGERPRINTS_PER_TILE", 16)
    fingerprints = generate_clustered_fingerprints(4, 500).tolist()
    roots = brute_force_components(
        len(fingerprints),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= max_bits,
    )
    components_df = find_fingerprint_components(
        create_df(spark, "fingerprint long", [(fp,) for fp in fingerprints * 2]),
        max_bits,
    )
    assert collect_row_counts(components_df) == collect_row_counts(
        [
            (fingerprints[i], fingerprints[root])
            for i, root in enumerate(roots)
            if root != i
        ]
    )


def test_document_fingerprints_and_groups_match_reference(spark):
    text_gen = Prose(5)
    originals = [text_gen.text(600) for _ in range(8)]
    texts = [
        *originals,
        *(
            text_gen.edited(text, edits)
            for text in originals
            for edits in (0, 1, 2, 40)
        ),
    ]
    texts += [
        None,
        "",
        " \n",
        "Éa  B\tc",
        "Éa b c",
        "éa b c",
        "a b c d",
        "a b c d e",
        text_gen.text(40_000),
    ]
    text_gen.shuffle(texts)
    tokenized = [split_on_whitespace(ascii_lower(text)) for text in texts]
    fingerprints = [
        simhash(
            [
                " ".join(words[i : i + 4])
                for i in range(max(len(words) - 3, bool(words)))
            ]
        )
        for words in tokenized
    ]
    roots = brute_force_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert len(set(roots)) < len(set(fingerprints))
    docs = create_documents_df(spark, texts)
    assert by_id(
        find_near_duplicate_groups(docs), "fingerprint", "component_id", "group_size"
    ) == [
        (f"{fp:016x}", root, roots.count(root)) for fp, root in zip(fingerprints, roots)
    ]
    assert collect_row_counts(
        drop_near_duplicates(docs.union(docs))
    ) == collect_row_counts([(root, texts[root]) for root in set(roots)])
