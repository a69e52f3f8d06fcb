from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_docs_df, random_words
from tillguard.errors import InputError
from tillguard.llm import jaccard_join
from tillguard.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillguard.llm.segments import SegmentedSets, SizeBands
from tillguard.llm.shingles import ShingleSets


def shingles(text, n=5):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - n + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + n]) for start in starts)


def brute_force_similar_pairs(sets, percent):
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield a, b, intersection_size, union_size


def apply_random_edits(random, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        position = random.randrange(len(tokens))
        tokens[position : position + random.randint(0, 1)] = random_words(
            random, random.randint(0, 2)
        )
    return tokens


@pytest.fixture(scope="module")
def texts():
    """Generate near duplicates above and below the similarity threshold.

    Includes a transitive chain, a large cluster and many texts that share boilerplate.
    """
    random = Random(5)
    corpus = []
    for length in (6, 9, 13, 24, 40, 75, 130, 400):
        original = random_words(random, length)
        corpus += [
            apply_random_edits(random, original, random.randint(0, 1 + length // 35))
            for _ in range(9)
        ]
        corpus += [
            original + random_words(random, length // 4 - margin) for margin in (0, 1)
        ]
    chain_tokens = random_words(random, 200)
    cluster_tokens = random_words(random, 90)
    boilerplate = random_words(random, 30)
    corpus += [chain_tokens[start : start + 49] for start in range(0, 150, 5)]
    corpus += [
        apply_random_edits(random, cluster_tokens, random.choice([0, 1, 1, 2, 3]))
        for _ in range(150)
    ]
    corpus += [
        boilerplate + random_words(random, random.randint(1, 20)) for _ in range(50)
    ]
    corpus = [
        *map(" ".join, corpus),
        "KA  mi\x0bTO",
        "ka mi to",
        "ka\xa0mi to",
        "É",
        "é",
    ]
    return random.sample(corpus + EDGE_CASE_TEXTS, len(corpus) + len(EDGE_CASE_TEXTS))


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_probe_allocation_has_no_false_negatives(percent):
    rng = np.random.default_rng(percent)
    bands = SizeBands(percent)
    for union_size in [*range(1, 70), 300, 1000] * 3:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        num_only_in_smaller = rng.integers(num_differences // 2 + 1)
        larger, smaller = (
            SegmentedSets(ShingleSets.of_bytes([np.sort(subset).tobytes()]), bands)
            for subset in (
                tokens[num_only_in_smaller:],
                tokens[: union_size - num_differences + num_only_in_smaller],
            )
        )
        index = np.concatenate([smaller.whole_keys(), smaller.deletion_keys()])
        # Worst case: give the highest cost to every posting list that contains the matching set.
        probes = larger.cheapest_probes(
            lambda keys: 1 + keys % 3 + 1e6 * np.isin(keys, index)
        )
        assert np.isin(probes, index).any()
        for left, right in ((larger, smaller), (smaller, larger)):
            num_shared_keys = np.isin(
                left.filled_keys()[0], right.filled_keys()[0]
            ).sum()
            assert num_shared_keys > left.filled_and_spare()[1].item()


def test_shingle_set_sizes_match_reference(texts):
    sets = ShingleSets.of_texts(pa.array([text or "" for text in texts]), 5)
    assert sets.sizes.tolist() == [len(shingles(text)) for text in texts]


@pytest.mark.parametrize("block_sets", [256, 3])
def test_near_duplicate_groups_match_brute_force(
    spark, texts, monkeypatch, request, block_sets
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", block_sets)
    if block_sets == 3:
        request.getfixturevalue("as_if_huge")
    sets = dict(enumerate(map(shingles, texts)))
    group_ids = list(sets)
    for a, b, *_ in brute_force_similar_pairs(sets, 80):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = [low if group_id == high else group_id for group_id in group_ids]
    groups_df = find_near_duplicate_groups(documents(spark, texts)).drop("class_id")
    assert_same_rows(
        groups_df, [(doc_id, len(sets[doc_id]), group_ids[doc_id]) for doc_id in sets]
    )


def test_finds_all_similar_pairs_between_equivalence_classes(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 4)
    class_id_by_shingles = {}
    class_ids = [
        class_id_by_shingles.setdefault(shingles(text, 3) or doc_id, doc_id)
        for doc_id, text in enumerate(texts)
    ]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts), n=3, percent=70)
    sets = {doc_id: shingles(texts[doc_id], 3) for doc_id in sorted(set(class_ids))}
    assert_same_rows(pairs_df, brute_force_similar_pairs(sets, 70))
    assert_same_rows(members_df.select("doc_id", "class_id"), enumerate(class_ids))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (7, "ka mi"),
        (-2, "KA MI"),
        (-2, "KA MI"),
        (3, None),
        (4, None),
        (None, "ka mi"),
    ]
    docs = create_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, docs.filter("doc_id IS DISTINCT FROM 7").distinct().collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(InputError, match="percent"):
        find_near_duplicate_groups(documents(spark, ["ka"]), percent=0)
