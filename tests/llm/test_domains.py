"""Tests for domain classifier training."""

from tillbook.llm.domains import DomainClassifier


def test_duplicate_examples_do_not_change_word_weights(spark):
    examples = [
        ("red green", "colours"),
        ("blue green", "colours"),
        ("one two", "numbers"),
    ]

    def fit_word_weights(rows: list[tuple]) -> dict:
        labelled_df = spark.createDataFrame(rows, "text string, domain string")
        return dict(DomainClassifier.train(labelled_df).words.collect())

    assert fit_word_weights(examples + examples[:1] * 500) == fit_word_weights(examples)
