"""Tests for the toxicity and quality classifiers on held-out documents. The toxic terms are made up."""

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words, table
from tests.support import read_rows
from tillbook.llm import linear
from tillbook.llm.quality import (
    loss_gradients,
    quality_grades,
    score_quality,
    train_quality,
)
from tillbook.llm.toxicity import (
    NGRAM_FEATURISER,
    FtrlLearner,
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)


def _generate_labelled_comments(count: int) -> list[tuple]:
    """Generate (doc_id, text, toxic) rows.

    Toxic comments contain 'blorg', or 'you' shortly before 'mud'. The others contain 'you' and 'mud' in
    reverse order or far apart.
    """
    rng, rows = random.Random(1), []
    for doc_id in range(count):
        filler = random_words(rng, 30, vocabulary=300)
        gap = filler[: rng.randrange(3)]
        phrase = [
            ["Blorg!"],
            ["you", *gap, "mud"],
            ["mud", *gap, "you"],
            ["you", *filler[:9], "mud"],
        ][doc_id % 4]
        rows.append(
            (
                doc_id,
                " ".join(filler[10:20] + phrase + filler[20:]),
                int(doc_id % 4 < 2),
            )
        )
    return rows


def test_sharded_training_learns_sparse_model_of_words_and_skip_grams(
    spark, many_tasks
):
    rows = _generate_labelled_comments(1200)
    train_df = spark.createDataFrame(rows[:1000], "doc_id long, text string, label int")
    model = linear.train(
        train_df, NGRAM_FEATURISER, FtrlLearner(), np.zeros(1), shard_bytes=40_000
    )
    assert 0 < len(model.features) < 100

    long_toxic_row = (5000, EDGE_CASE_ROWS[-1][1] + " blorg", 1)
    held_out = [
        *rows[1000:],
        long_toxic_row,
        *((doc_id, text, 0) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, [row[:2] for row in held_out])
    scored = score_toxicity(docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert Counter((row.doc_id, row.predicted) for row in scored) == Counter(
        row[::2] for row in held_out
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == sum(
        not toxic for *_, toxic in held_out
    )


def test_ftrl_follows_its_update_rule():
    model = linear.LinearModel(np.empty(0, np.uint32), np.empty(0), np.zeros(1))
    example = linear.Example(np.empty(0, int), np.empty(0), 1)
    # The gradient is -0.5, so the weight is 0.5 / ((1 + 0.5) / 2 + 0.25).
    assert FtrlLearner(alpha=2, beta=1, l2=0.25, passes=1)(
        model, [example]
    ).intercepts == pytest.approx([0.5])


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = documents(
        spark, [(n // 2, f"text {n}") for n in range(40)] + [(None, "no id")]
    )
    label_rows = [(n, n % 2) for n in range(1, 999)] + [(0, None), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    assert sorted(
        row.doc_id
        for row in linear.sample_labelled_documents(docs, labels_df, 99).collect()
    ) == list(range(1, 20))
    assert linear.sample_labelled_documents(docs, labels_df, 7).count() == 7


@pytest.mark.parametrize(
    "labels",
    [[], [(9001, 1, 0), (9002, None, None), (None, 0, 1), (9004, 1, 0), (9004, 1, 0)]],
)
def test_empty_or_single_class_labels_reject_no_documents(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS[:-1])
    labels_df = table(spark, "labels", labels)
    toxicity_model = train_toxicity(docs, labels_df)
    quality_model = train_quality(
        docs, labels_df.withColumnRenamed("quality", "grade"), top_grade=2
    )
    assert [
        row.predicted for row in score_toxicity(docs, toxicity_model).collect()
    ] == [0] * len(EDGE_CASE_ROWS[:-1])
    assert [row.keep for row in score_quality(docs, quality_model).collect()] == [
        True
    ] * len(EDGE_CASE_ROWS[:-1])
    assert (
        score_toxicity(docs.limit(0), toxicity_model).collect()
        == score_quality(docs.limit(0), quality_model).collect()
        == []
    )


@pytest.mark.parametrize("grade", range(4))
def test_ordinal_gradients_match_finite_differences(grade):
    def loss(score: float, first_cutpoint: float, *log_gaps: float) -> float:
        cumulative_probs = 1 / (
            1 + np.exp(score - np.cumsum([first_cutpoint, *np.exp(log_gaps)]))
        )
        return -np.log(np.diff([0, *cumulative_probs, 1])[grade])

    point = np.array([0.3, -1.0, 0.2, -0.4])
    finite_differences = [
        (loss(*point + step) - loss(*point - step)) / 2e-6 for step in 1e-6 * np.eye(4)
    ]
    assert np.append(*loss_gradients(point[0], point[1:], grade)) == pytest.approx(
        finite_differences, abs=1e-6
    )


def test_quality_model_learns_five_ordinal_grades(spark):
    rng = random.Random(2)
    fine_word_counts = (20 * (n % 5) for n in range(900))
    texts = (
        random_words(rng, n_fine, 60, "fine")
        + random_words(rng, 80 - n_fine, 60, "poor")
        for n_fine in fine_word_counts
    )
    rows = list(enumerate(map(" ".join, texts)))
    grades_df = spark.createDataFrame(
        [(n, n % 5) for n in range(700)] + [(1, 99), (2, None)],
        "doc_id long, grade int",
    )
    model = train_quality(documents(spark, rows), grades_df, top_grade=4)
    assert len(model.intercepts) == 4 and all(np.diff(model.intercepts) > 0)

    scored = score_quality(
        documents(spark, rows[700:] + EDGE_CASE_ROWS), model, min_grade=3
    ).collect()
    assert len(scored) == 200 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.expected_grade <= 4 and 0 <= row.tail_probability <= 1
        for row in scored
    )
    held_out = [row for row in scored if row.doc_id in range(700, 900)]
    assert np.mean([abs(row.expected_grade - row.doc_id % 5) for row in held_out]) < 0.3
    assert np.mean([row.keep == (row.doc_id % 5 >= 3) for row in held_out]) > 0.95


@pytest.mark.parametrize(
    "query, label, decision, columns",
    [
        (
            toxicity_scores,
            "toxic",
            "predicted",
            "held_out:boolean,score:double,predicted:int",
        ),
        (
            quality_grades,
            "quality",
            "keep",
            "expected_grade:double,tail_probability:double,keep:boolean,held_out:boolean",
        ),
    ],
    ids=["toxicity", "quality"],
)
def test_queries_are_accurate_on_held_out_labels(
    spark, large_dir, query, label, decision, columns
):
    result = query(spark, large_dir)
    assert result.schema.simpleString() == f"struct<doc_id:bigint,{columns}>"
    scored = {row.doc_id: row for row in result.collect()}
    assert len(scored) == len(read_rows(large_dir, "documents"))
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = (
        row for row in read_rows(large_dir, "labels") if scored[row["doc_id"]].held_out
    )
    confusion_matrix = Counter(
        (row[label], int(scored[row["doc_id"]][decision])) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
    )
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
        <= 0.02 * confusion_matrix.total()
    )
