"""Tests for data mixing with soft domain membership."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words, words_of
from tests.support import get_physical_plan
from tillbook.llm.domains import OTHER_DOMAIN, DomainClassifier
from tillbook.llm.mixing import Mixture, train_language_classifier, mixing_rates


@pytest.fixture(scope="module")
def rows():
    """Generate a skewed corpus: mostly language 'aa', half from one source, with unlabelled bilingual texts."""
    rng, corpus_rows = random.Random(1), []
    for doc_id in range(900):
        lang = rng.choice(["aa"] * 7 + ["bb"] * 2 + [None])
        length = rng.randrange(10, 40)
        words = [
            word
            for prefix in ([lang] * 2 if lang else ["aa", "bb"])
            for word in random_words(rng, length, 40, prefix)
        ]
        corpus_rows.append(
            (doc_id, " ".join(words), lang, rng.choice(["hot", "hot", "mild", "cold"]))
        )
    return corpus_rows


@pytest.fixture(scope="module")
def classifier(spark, rows):
    return train_language_classifier(documents(spark, rows))


def _token_shares(rate_rows: list, weight_fn=lambda row: row.rate) -> dict:
    totals = Counter()
    for row in rate_rows:
        for name, share in {**row.posterior, row.source: 1}.items():
            totals[name] += weight_fn(row) * row.n_tokens * share
    total_tokens = sum(row.n_tokens for row in rate_rows)
    return {name: total / total_tokens for name, total in totals.items()}


def test_expected_token_shares_meet_domain_and_source_targets(
    spark, many_tasks, rows, classifier
):
    mixture = Mixture({"aa": 2, "bb": 3}, {"hot": 1, "mild": 1, "cold": 2}, size=0.5)
    rate_rows = mixture.rates(documents(spark, rows), classifier).collect()
    targets = {"aa": 0.2, "bb": 0.3, "hot": 0.125, "mild": 0.125, "cold": 0.25}
    assert _token_shares(rate_rows) == pytest.approx(targets, abs=0.001)
    assert _token_shares(rate_rows, lambda row: row.copies) == pytest.approx(
        targets, abs=0.04
    )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rate_rows
    )
    bilingual_posteriors = [
        row.posterior["aa"] for row in rate_rows if rows[row.doc_id][2] is None
    ]
    assert all(
        row.posterior[rows[row.doc_id][2]] > 0.999
        for row in rate_rows
        if rows[row.doc_id][2]
    )
    assert all(0.001 < posterior < 0.999 for posterior in bilingual_posteriors)


def test_unambiguous_memberships_converge_in_three_steps(spark, rows, classifier):
    mixture = Mixture({"aa": 1, "bb": 1}, {"hot": 2, "mild": 1, "cold": 2}, max_steps=3)
    rate_rows = mixture.rates(
        documents(spark, [row for row in rows if row[2]]), classifier
    ).collect()
    assert _token_shares(rate_rows) == pytest.approx(
        {"aa": 0.5, "bb": 0.5, "hot": 0.4, "mild": 0.2, "cold": 0.4}, abs=0.001
    )


def test_converges_when_each_source_maps_to_one_domain(spark, rows, classifier):
    aligned_rows = [
        (doc_id, text, lang, f"site {lang}") for doc_id, text, lang, _ in rows if lang
    ]
    rate_rows = (
        Mixture(smoothing=0, max_steps=6)
        .rates(documents(spark, aligned_rows), classifier)
        .collect()
    )
    assert _token_shares(rate_rows) == pytest.approx(
        dict.fromkeys(["aa", "bb", "site aa", "site bb"], 0.5), abs=0.001
    )


def test_rates_stay_in_bounds_when_target_is_infeasible(spark, rows, classifier):
    monolingual_rows = [row for row in rows if row[2]]
    mixture = Mixture(
        {"bb": 1, "absent": 0}, smoothing=1, max_rate=1.5, tolerance=0.002
    )
    rate_rows = mixture.rates(documents(spark, monolingual_rows), classifier).collect()
    assert {row.rate for row in rate_rows if row.posterior["bb"] > 0.5} == {1.5}
    assert all(0 <= row.rate < 0.5 for row in rate_rows if row.posterior["aa"] > 0.5)


def test_meets_per_source_targets_with_1000_sources(spark):
    small_source_rows = [
        (n, "word " * (2 + n % 7), None, f"site{n}") for n in range(999)
    ]
    null_source_rows = [(1000 + n, "word " * 2, None, None) for n in range(500)]
    docs = documents(spark, small_source_rows + null_source_rows)
    shares = _token_shares(
        Mixture(smoothing=0).rates(docs, train_language_classifier(docs)).collect()
    )
    assert shares.pop(OTHER_DOMAIN) == pytest.approx(1, rel=0.001)
    assert shares.pop(None) == pytest.approx(0.001, abs=0.0001)
    assert shares == pytest.approx(
        {source: 0.001 for *_, source in small_source_rows}, rel=0.001
    )


@pytest.mark.parametrize(
    "weights, named, rest",
    [({"named": 1}, 3, 0), ({"named": 1, OTHER_DOMAIN: 1}, 1.5, 0.75)],
)
def test_unlisted_sources_share_fallback_weight_or_are_dropped(
    spark, weights, named, rest
):
    docs = documents(
        spark,
        [
            (1, "word", None, "named"),
            (2, "word", None, "unnamed"),
            (3, "word", None, None),
        ],
    )
    rates = {
        row.source: row.rate
        for row in Mixture(None, weights)
        .rates(docs, train_language_classifier(docs))
        .collect()
    }
    assert rates == pytest.approx(
        {"named": named, "unnamed": rest, None: rest}, abs=0.001
    )


def test_edge_case_rows_are_sampled_at_computed_rates(spark, rows, classifier):
    input_rows = rows[:60] + EDGE_CASE_ROWS + [(1, rows[1][1], None, "another")]
    docs = documents(spark, input_rows)
    mixture = Mixture(max_steps=4)
    rate_rows = mixture.rates(docs, classifier).collect()
    sampled_df = mixture.draw(docs, classifier)
    expected_token_counts = Counter(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in input_rows
    )
    assert (
        Counter((row.doc_id, row.n_tokens) for row in rate_rows)
        == expected_token_counts
    )
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in rate_rows)
    assert sampled_df.dtypes == docs.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in rate_rows for _ in range(row.copies)
    )
    assert (
        Counter(map(tuple, sampled_df.select("doc_id", "source").collect())) == expected
    )


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")], [(1, "no labels here")]])
def test_keeps_all_rows_when_corpus_has_no_labels_or_tokens(spark, given):
    docs = documents(spark, given)
    rate_rows = Mixture().rates(docs, train_language_classifier(docs)).collect()
    assert [(row.posterior, row.rate, row.copies) for row in rate_rows] == [
        ({OTHER_DOMAIN: 1.0}, 1.0, 1)
    ] * len(given)


def test_rare_domains_are_merged_into_other_domain(spark):
    examples = [("x", "a"), ("x", "a"), ("y", "b"), (None, "c"), ("z", None)]
    labelled_df = spark.createDataFrame(examples, "text string, domain string")
    assert DomainClassifier.train(labelled_df, max_domains=1).domains == [
        OTHER_DOMAIN,
        "a",
    ]


def test_physical_plans_contain_no_python_udfs(spark, rows, classifier):
    docs = documents(spark, rows)
    for result in (
        classifier.posteriors(docs),
        Mixture(max_steps=1).draw(docs, classifier),
    ):
        assert not re.search("Python|InArrow|Pandas", get_physical_plan(result))


def test_query_rebalances_languages_and_sources(spark, sample_dir):
    rate_rows = mixing_rates(spark, sample_dir).collect()
    input_shares = _token_shares(rate_rows, lambda row: 1)
    output_shares = _token_shares(rate_rows)
    for names in (set(rate_rows[0].posterior), {row.source for row in rate_rows}):
        sqrt_shares = {name: input_shares[name] ** 0.5 for name in names}
        assert all(
            output_shares[name]
            == pytest.approx(sqrt_shares[name] / sum(sqrt_shares.values()), abs=0.001)
            for name in names
        )
