"""Tests for MinHash and bitmap sketch guarantees, and for near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from chartreach.llm.minhash import (
    JaccardSimilarity,
    fold_bitmap,
    compute_one_permutation_signatures,
    compute_parity_bitmaps,
)
from chartreach.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, records, create_session_with_config, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_near_duplicates,
    documents,
    generate_words,
    generate_edge_case_documents,
    generate_text,
    get_shingles,
)

TRIGRAM_SIMILARITY = JaccardSimilarity(shingle_words=3, percent=85)


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        edited_words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), "bb"
        )
    return " ".join(edited_words)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_hashing_preserves_intersection_sizes(size):
    rng = random.Random(size)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(rng.choices("aAbéÉ", k=rng.randrange(9))) for _ in range(120)),
    ]
    hashed = [
        set(hashes.tolist())
        for hashes in JaccardSimilarity(size).shingle_sets(pa.array(texts))
    ]
    reference = [get_shingles(text, size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    starts = [
        2 * size * pair + shift for pair in range(100) for shift in (0, size // 3)
    ]
    shingle_sets = JaccardSimilarity(1).shingle_sets(
        pa.array([make_numbered_text(start, start + size) for start in starts])
    )
    signatures = compute_one_permutation_signatures(shingle_sets, 128)
    assert all(
        set(signature) <= set(hashes)
        for signature, hashes in zip(signatures, shingle_sets)
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("scale", [1, 10])
def test_pairs_at_similarity_threshold_share_lsh_bucket(scale):
    similarity = JaccardSimilarity(1, 85)
    starts = range(0, 20_000 * scale, 20 * scale)
    texts = [
        make_numbered_text(start, start + size * scale)
        for start in starts
        for size in (17, 20)
    ]
    buckets = similarity.buckets(
        similarity.shingle_sets(pa.array(texts))
    ).values.reshape(len(texts), -1)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() >= 0.999


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = random.Random(4)
    for num_words in (5, 60, 64, 700):
        words = generate_words(rng, num_words)
        shingle_sets = TRIGRAM_SIMILARITY.shingle_sets(
            pa.array(
                [apply_random_edits(rng, words, num_edits) for num_edits in range(5)]
                * 2
            )
        )
        bitmaps = list(compute_parity_bitmaps(shingle_sets))
        folded_bitmaps = [
            fold_bitmap(bitmap, min(map(len, bitmaps))) for bitmap in bitmaps
        ]
        original_hashes, *_ = shingle_sets
        for hashes, bitmap in zip(shingle_sets, folded_bitmaps):
            assert np.bitwise_count(bitmap ^ folded_bitmaps[0]).sum() <= len(
                np.setxor1d(hashes, original_hashes)
            )


@pytest.mark.parametrize(
    ("broadcasts", "block_shingles"),
    [("10m", 500_000), ("-1", 4_000)],
    ids=["whole", "in tiles"],
)
def test_near_duplicate_groups_match_brute_force(spark, broadcasts, block_shingles):
    rng = random.Random(5)
    base_words = generate_words(rng, 120)
    other_words = generate_words(rng, 120, "cc")
    # Assign the lowest IDs to the most heavily edited copies, so the star graph centres are poor representatives.
    texts = [
        apply_random_edits(rng, base_words, num_edits)
        for num_edits in sorted(rng.choices(range(1, 9), k=200), reverse=True)
    ]
    texts += [make_numbered_text(4 * i, 4 * i + 60) for i in range(25)]
    # Add one pair exactly at the similarity threshold and one just below it.
    texts += [
        make_numbered_text(*bounds)
        for bounds in ((1000, 1019), (1000, 1022), (2000, 2018), (2000, 2021))
    ]
    texts += [
        " ".join(other_words),
        "\n".join(other_words) + " ",
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        *["same text here"] * 100,
    ]
    texts_by_id = {**dict(generate_edge_case_documents()), **dict(enumerate(texts))}

    session = create_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}
    )
    groups_df = find_near_duplicate_groups(
        documents(session, texts_by_id.items()), TRIGRAM_SIMILARITY, block_shingles
    )
    assert_same_rows(tuples(groups_df), brute_force_near_duplicates(texts_by_id, 3, 85))


def test_keeps_one_full_row_per_group_with_duplicate_and_null_ids(spark):
    rng = random.Random(6)
    text_a, text_b, text_c = sorted(generate_text(rng, 200) for _ in range(3))
    expected_rows = [
        (1, text_a),
        (4, text_c),
        (5, None),
        (6, None),
        (7, ""),
        (None, text_a),
        (None, text_a),
    ]
    duplicate_rows = [
        (2, text_a + " more"),
        (2, text_b),
        (3, text_b),
        (4, text_c),
        (4, text_c + " z"),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    assert_same_rows(records(deduped_df), records(documents(spark, expected_rows)))


def test_rejects_invalid_similarity_parameters():
    for params in ({"shingle_words": 0}, {"percent": 101}, {"percent": 5}):
        with pytest.raises(ValueError):
            JaccardSimilarity(**params)
