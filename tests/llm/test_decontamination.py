"""Tests for benchmark decontamination. All benchmark items defined here are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    create_docs_df,
    random_words,
)
from tillguard.llm import decontamination, latent_space, queries
from tillguard.llm.decontamination import (
    MatchCriteria,
    drop_contaminated_docs,
    find_contamination,
)
from tillguard.session import create_small_df


def create_benchmark_df(spark, texts):
    items_df = create_small_df(spark, enumerate(texts), "item_id bigint, text string")
    return with_conflicting_columns(items_df)


def collect_match_pairs(matches_df):
    return {(row.doc_id, row.item_id) for row in matches_df.collect()}


def perturb_tokens(random, tokens, edit_rate):
    return [
        prose(random, random.randint(0, 2)) if random.random() < edit_rate else t
        for t in tokens
    ]


def test_distributed_decomposition_matches_exact_svd(spark):
    rng = np.random.default_rng(1)
    topics = rng.integers(2, 90, (6, latent_space.PASSAGE_WORDS), np.int32)
    rows = topics[rng.integers(6, size=200)]
    idf = rng.uniform(1, 5, 90).astype(np.float32)
    weighted_rows = [(row.tobytes(), 1.0) for row in rows]
    passages_df = create_small_df(spark, weighted_rows, "terms binary, weight double")
    vectors = latent_space.fit_term_vectors(
        passages_df.repartition(3), idf, rank=4, seed=0
    )

    matrix = [
        np.bincount(row, minlength=90) * idf / np.linalg.norm(idf[row]) for row in rows
    ]
    _, singular_values, vt = np.linalg.svd(matrix)
    expected = vt[:4].T / np.sqrt(1 + singular_values[:4] ** 2) * idf[:, None]
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=1e-4)


def test_idf_counts_each_term_once_per_document(spark):
    vocabulary = latent_space.Vocabulary.of_texts(pa.array(["ka mi"]))
    docs = documents(spark, ["ka KA ka", "Ka, mi!", "to", None])
    idf, total = latent_space.compute_idf(docs, vocabulary)
    _, terms = vocabulary.read(pa.array(["ka mi"]))
    assert total == 6 and idf[terms] == pytest.approx(np.log([6 / 3, 6 / 2]))


def test_retrieval_recall_against_exhaustive_search(spark):
    random = Random(2)
    items = [random_words(random, random.randint(12, 90)) for _ in range(60)]
    injected_items = [
        perturb_tokens(random, item, edit_rate)
        for edit_rate in (0, 0.2)
        for item in items
    ]
    texts = [
        " ".join(
            random_words(random, random.randrange(90)) + t + random_words(random, 30)
        )
        for t in injected_items
    ]
    docs = documents(spark, texts + [prose(random, 150) for _ in range(60)])
    benchmark_df = create_benchmark_df(
        spark, (" ".join(item).title() + "?" for item in items)
    )

    retrieved = collect_match_pairs(
        find_contamination(docs, benchmark_df, MatchCriteria(rank=64))
    )
    exhaustive = collect_match_pairs(
        find_contamination(docs, benchmark_df, MatchCriteria(min_cosine=-np.inf))
    )
    assert retrieved <= exhaustive <= {(doc_id, doc_id % 60) for doc_id in range(120)}
    assert (
        retrieved >= {(doc_id, doc_id) for doc_id in range(60)}
        and len(retrieved) >= 0.98 * len(exhaustive) > 110
    )


@pytest.mark.parametrize(
    "criteria", [MatchCriteria(), MatchCriteria(min_cosine=np.inf)]
)
def test_detects_every_13_gram_overlap_regardless_of_word_frequency(spark, criteria):
    random = Random(6)
    common_words = [f"c{i}" for i in range(20)]
    items = [
        random_words(random, 22)
        + random.sample(common_words, 20)
        + random_words(random, 22)
        for _ in range(5)
    ]
    texts = [" ".join(random.choices(common_words, k=60)) for _ in range(300)]
    expected = set()
    for item_id, item in enumerate(items):
        for start in range(len(item) - 12):
            expected.add((len(texts), item_id))
            prefix, suffix = random_words(random, start, "zu"), random_words(
                random, start % 3 * 20, "zu"
            )
            texts += [
                " ".join(prefix + item[start : start + size] + suffix)
                for size in (13, 7)
            ]
    benchmark_df = create_benchmark_df(spark, map(" ".join, items))
    assert (
        collect_match_pairs(
            find_contamination(documents(spark, texts), benchmark_df, criteria)
        )
        == expected
    )


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    question_words = [f"q{i}" for i in range(20)]
    paraphrase = " und ".join(question_words[::2])
    texts = [
        f"{paraphrase} is forty two",
        f"{paraphrase} is forty one",
        "forty two " * 30,
    ]
    docs = documents(spark, texts + [prose(Random(seed), 20) for seed in range(200)])
    question = " ".join(question_words)
    benchmark_rows = [
        (1, question, "Forty-two"),
        (2, f"{question} Answer: forty one", None),
    ]
    benchmark_df = create_small_df(
        spark, benchmark_rows, "item_id bigint, text string, answer string"
    )
    matches_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "item_id", "has_answer"
    )
    assert_same_rows(matches_df, [(0, 1, True), (1, 2, True)])


def test_detects_item_present_in_a_third_of_documents(spark):
    random = Random(5)
    items = [prose(random, 12) for _ in range(30)]
    injected_items = [items[0]] * 100 + [""] * 200
    texts = [
        f"{prose(random, i % 64)} {item} {prose(random, 40)}"
        for i, item in enumerate(injected_items)
    ]
    matches_df = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, items)
    )
    assert collect_match_pairs(matches_df) == {(doc_id, 0) for doc_id in range(100)}


def test_handles_edge_case_rows_with_multi_block_benchmark(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 900)
    random = Random(3)
    item = prose(random, 20)
    long_item = random_words(random, 200)
    contaminated_rows = [
        (None, item),
        (0, item),
        (0, item),
        (50, f"{prose(random, 30_000)} {item}"),
    ]
    contaminated_rows.append(
        (
            51,
            " ".join(
                random_words(random, 40) + long_item[100:125] + random_words(random, 40)
            ),
        )
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ka"), (8, "ka")]
    benchmark_df = create_benchmark_df(
        spark, [item, item, " ".join(long_item), None, "", "ka mi"]
    )
    decontaminated_df = drop_contaminated_docs(
        create_docs_df(spark, contaminated_rows + clean_rows), benchmark_df
    )
    assert_same_rows(decontaminated_df, create_docs_df(spark, clean_rows).collect())


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    item = prose(Random(4), 20)
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, [item])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, [item]), create_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_sample_data_contamination_matches_substring_search(spark, medium_data):
    def normalize(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.lower()).split()
        )

    def read_normalized(table_name):
        rows = queries.read_corpus_table(spark, medium_data, table_name).collect()
        return [(row[0], normalize(row.text)) for row in rows]

    docs = read_normalized("documents")
    items = read_normalized("benchmark")
    item_ids_by_doc = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in docs
    }
    result_df = queries.benchmark_leaks(spark, medium_data).drop("overlap")
    assert any(item_ids_by_doc.values())
    assert_same_rows(
        result_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    input_sizes = []
    original_fit = latent_space.fit_term_vectors

    def fit_spy(passages_df, *args):
        input_sizes.append(passages_df.selectExpr("sum(length(terms))").first()[0])
        return original_fit(passages_df, *args)

    monkeypatch.setattr(latent_space, "fit_term_vectors", fit_spy)
    item = prose(Random(7), 20)
    docs = documents(spark, [item, *(f"note {i}" for i in range(25_000))])
    assert collect_match_pairs(
        find_contamination(docs, create_benchmark_df(spark, [item]))
    ) == {(0, 0)}
    assert input_sizes == [25_002 * 4 * latent_space.PASSAGE_WORDS]


def test_gram_product_matches_dense_result_for_rare_and_frequent_terms(monkeypatch):
    monkeypatch.setattr(latent_space, "_PAIRED_TERMS", 86)
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 90, (400, latent_space.PASSAGE_WORDS), np.int32)
    idf = rng.uniform(1, 5, 90)
    weights = rng.random(400)
    projection = rng.random((90, 5))
    projection[:2] = 0
    product = latent_space._PartialGramProduct(idf, projection)
    product.add(rows, weights)
    matrix = np.array(
        [np.bincount(row, minlength=90) / np.linalg.norm(idf[row]) for row in rows]
    )
    assert product.total()[2:] == pytest.approx(
        ((matrix.T * weights) @ matrix @ projection)[2:]
    )
