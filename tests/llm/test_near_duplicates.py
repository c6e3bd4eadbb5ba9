"""Tests for sketch accuracy and for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from martwright.llm.queries import near_duplicates
from martwright.llm.set_sketch import JointLikelihood, merge_sketches, sketch_sets
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_duplicates(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if (
            left
            and b not in groups[a]
            and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(4)}"
    return " ".join(words)


def compute_sketches(sets: np.ndarray) -> np.ndarray:
    return sketch_sets(sets.ravel(), np.arange(len(sets) + 1) * sets.shape[1])


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    partial_sketches = sketch_sets(
        np.append(elements, elements[:100]), np.array([0, 1, 1, 600, 1000])
    )
    assert (
        merge_sketches(partial_sketches) == compute_sketches(elements[None])[0]
    ).all()


@pytest.mark.parametrize(
    "shared, left, right",
    [(300, 350, 350), (300, 300, 400), (100, 400, 250), (0, 50, 50)],
)
def test_joint_estimate_is_accurate_and_retains_pairs_at_threshold(shared, left, right):
    elements = np.random.default_rng(1).integers(
        2**64, size=(500, left + right - shared), dtype=np.uint64
    )
    sizes = (np.full(500, left), np.full(500, right))
    similarity = shared / elements.shape[1]
    likelihood = JointLikelihood(
        compute_sketches(elements[:, :left]),
        compute_sketches(elements[:, -right:]),
        *sizes,
    )
    errors = likelihood.estimate() - similarity
    evidence = likelihood.evidence_against(0.75)
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045
    assert evidence.max() < 10 if similarity >= 0.75 else evidence.min() > 30


@pytest.mark.parametrize(
    "session, tile_shingles", [("spark", 1 << 19), ("spark_at_scale", 8000)]
)
def test_groups_match_brute_force_for_clusters_chains_and_shared_passages(
    request, session, tile_shingles
):
    rng = random.Random(tile_shingles)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [original] * 250
        + [apply_random_edits(rng, original, rng.randrange(1, 9)) for _ in range(250)]
        + chain
    )
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(150)
    ]
    texts += [generate_text(rng, rng.randrange(8), 4) for _ in range(80)]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    groups = find_near_duplicate_groups(
        make_documents(request.getfixturevalue(session), rows),
        tile_shingles=tile_shingles,
    )
    assert_same_rows(collect_rows(groups), brute_force_duplicates(rows))


def test_groups_pairs_at_jaccard_threshold_but_not_below(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = list(
        enumerate(
            [
                make_text("a", 400),
                make_text("A", 300),
                make_text("b", 400),
                make_text("b", 299),
                "École",
                "école",
            ]
        )
    )
    groups = find_near_duplicate_groups(make_documents(spark, rows)).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 5]


def test_sample_groups_match_brute_force(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        collect_rows(near_duplicates(spark, sample_dir)), brute_force_duplicates(rows)
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                *EDGE_CASE_ROWS,
                (None, "ONE"),
                (50, EDGE_CASE_ROWS[8][1] + " more"),
                (51, ""),
            ],
        )
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated_docs.select("doc_id", "text")),
        [*set(EDGE_CASE_ROWS), (51, "")],
    )
    assert collect_rows(drop_near_duplicates(docs.limit(0))) == []
