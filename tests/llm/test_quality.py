import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, random_text, table, random_words
from tests.support.compare import sorted_rows
from tripmart.llm.corpus import sample_labelled_docs
from tripmart.llm.quality import (
    FtrlParams,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)

LABELS = "doc_id bigint, label int"


def make_labelled_texts(seed, count):
    """Generate labelled synthetic prose and three kinds of spam: all caps, repeated words and keyword stuffing."""
    rng = random.Random(seed)
    spam_generators = [
        lambda: " ".join(f"{word.upper()}!!" for word in random_words(rng, 60)),
        lambda: " ".join(word for word in random_words(rng, 6) for _ in range(12)),
        lambda: " buy now ".join(random_text(rng, 5) for _ in range(12)),
    ]
    clean_texts = [random_text(rng, rng.choice([15, 80, 400])) for _ in range(count)]
    return [
        (n, spam_generators[n % 3](), 0) if n % 4 == 0 else (n, text, 1)
        for n, text in enumerate(clean_texts)
    ]


def fit(spark, rows, **options):
    docs = table(spark, rows, "doc_id bigint, text string, label int")
    return fit_quality_model(docs, docs.select("doc_id", "label"), **options)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, make_labelled_texts(1, 600), shard_examples=200)


def test_shard_averaged_model_filters_held_out_spam(spark, model):
    held_out = make_labelled_texts(2, 400)
    docs = table(spark, held_out, "doc_id bigint, text string, quality int").withColumn(
        "row", F.lit("mine")
    )
    assert sorted_rows(drop_low_quality(docs, model, 0.5)) == sorted_rows(
        [(*row, "mine") for row in held_out if row[2]]
    )


def test_model_is_independent_of_row_order(spark, model):
    assert np.array_equal(
        fit(spark, make_labelled_texts(1, 600)[::-1], shard_examples=200).weights,
        model.weights,
    )


def test_l1_penalty_produces_sparse_weights(spark, model):
    sparse_model = fit(spark, make_labelled_texts(1, 600), ftrl=FtrlParams(l1=0.5))
    assert (
        0
        < np.count_nonzero(sparse_model.weights)
        < np.count_nonzero(model.weights) / 50
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, model):
    prefix = random_text(random.Random(3), 20_000)
    texts = [*EDGE_CASE_TEXTS, prefix, prefix + " BA!! DE!!" * 200_000]
    scores = [
        score
        for _, score in sorted(
            score_quality(table(spark, enumerate(texts)), model).drop("text").collect()
        )
    ]
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert scores[-1] < 0.5 < scores[-2]


def test_training_sample_excludes_invalid_labels_and_is_bounded(spark):
    docs = table(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, None), (4, 0), (4, 1), (None, 1), (5, 1)],
        LABELS,
    )
    assert sorted_rows(sample_labelled_docs(docs, labels_df, 100)[0]) == [
        (1, 1, "a"),
        (2, 0, None),
    ]
    assert sample_labelled_docs(docs, labels_df.filter("doc_id < 3"), 1)[1] == 1

    untrained_model = fit_quality_model(docs, labels_df.filter("doc_id > 2"))
    assert {row.quality for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
