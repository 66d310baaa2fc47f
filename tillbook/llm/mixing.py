"""Resample a corpus to target mixture weights, using posteriors as soft domain assignments.

Each document gets a sampling rate, its expected number of copies. It contributes rate * tokens * posterior to
each domain, and rate * tokens to its source. Projected gradient descent finds rates between 0 and a maximum
that minimise the squared error between these totals and their targets.

Only built-in expressions run on the executors. Each step is one aggregation over a DataFrame without the text.
Per-source totals stay distributed, so any number of sources is supported; only per-domain totals are collected.
Rates are never stored between steps: each is a fold of the step history over the document's own
assignments, so a failed task can simply recompute it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.documents import explode_repeats, to_keyed_rows, read_corpus
from tillbook.llm.domains import OTHER_DOMAIN, DomainClassifier
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import make_rolling_materializer, materialize

# Dividing each squared error by its baseline total bounds the curvature at 2, so step sizes up to 1 are stable.
# The curvature is 2 for total mixture size, which both sources and domains constrain, and near 1 for shifts
# between confident assignments. Alternating between the two inverses removes both kinds of error in few steps.
_STEP_SIZES = (1.0, 0.5)


def _source_totals(docs: DataFrame, rate: Column, n_domains: int) -> DataFrame:
    """Sum the expected tokens at `rate` per source `group`, in total (`reached`) and by domain (`parts`)."""
    with_expected = docs.withColumn("expected", rate * col("tokens"))
    domain_tokens = array(
        *(F.sum(col("expected") * col("posterior")[i]) for i in range(n_domains))
    )
    return with_expected.groupBy("group").agg(
        F.sum("expected").alias("reached"), domain_tokens.alias("parts")
    )


def _domain_totals(
    sources: DataFrame, n_domains: int, extra_column: Column
) -> list[float]:
    """Return each domain's token total across `sources`, followed by the sum of `extra_column`."""
    summands = [*(col("parts")[i] for i in range(n_domains)), extra_column]
    return list(
        sources.agg(*(zeroifnull(F.sum(summand)) for summand in summands)).first()
    )


@dataclass(frozen=True)
class Mixture:
    """Target weights and convergence settings for a data mixture.

    `domain_weights` and `source_weights` are relative. Unlisted names have weight 0, unless `source_weights`
    has an `OTHER_DOMAIN` entry, which also covers null sources. If either is None, its weights default to the
    corpus token shares raised to the power `smoothing`: 1 keeps the original distribution and 0 makes it
    uniform. With default weights, every source gets its own target, however small. The mixture has `size` times
    the corpus's tokens, and each document's sampling rate is capped at `max_rate`. Fitting stops when a step
    changes both the source and domain totals by at most `tolerance` times the mixture size, or after
    `max_steps`. Infeasible targets are approximated as closely as possible.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str, float] | None = None
    smoothing: float = 0.5
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        for weights in filter(
            lambda x: x is not None, (self.domain_weights, self.source_weights)
        ):
            if sum(weights.values()) <= 0 or min(weights.values()) < 0:
                raise ValueError(
                    "weights can't be negative, and at least one must be positive"
                )

    @property
    def _first_rate(self) -> float:
        return float(min(self.size, self.max_rate))

    def _group(self) -> Column:
        """Return the grouping key that maps a document's source to its target."""
        if self.source_weights is None:
            return coalesce("source", lit(OTHER_DOMAIN))
        return when(col("source").isin(*self.source_weights), col("source")).otherwise(
            OTHER_DOMAIN
        )

    def _source_weight(self) -> Column:
        if self.source_weights is None:
            return when(col("natural") > 0, F.pow("natural", self.smoothing)).otherwise(
                0.0
            )
        names = list(self.source_weights)
        weights = list(map(float, self.source_weights.values()))
        return zeroifnull(
            try_element_at(map_from_arrays(lit(names), lit(weights)), "group")
        )

    def _domain_targets(self, domains: list[str], baseline: list[float]) -> list[float]:
        weights = self.domain_weights
        if weights is None:
            weights = {
                name: tokens**self.smoothing
                for name, tokens in zip(domains, baseline)
                if tokens
            }
        return [
            self.size
            * sum(baseline)
            * weights.get(name, 0)
            / (sum(weights.values()) or 1)
            for name in domains
        ]

    def _rate(self, domain_steps: list[list[float]]) -> Column:
        """Compute a document's rate by replaying `domain_steps` (per-domain updates) and its source's `steps`."""
        if not domain_steps:
            return lit(self._first_rate)
        steps_sql = ", ".join(
            f"array({', '.join(f'{update!r}D' for update in step)})"
            for step in domain_steps
        )
        step_matrix = expr(f"array({steps_sql})")

        def apply_step(rate: Column, step: Column) -> Column:
            domain_updates = (
                col("posterior")[i] * step_matrix[step][i]
                for i in range(len(domain_steps[0]))
            )
            unclipped_rate = rate - sum(domain_updates) - col("steps")[step]
            return least(greatest(unclipped_rate, lit(0.0)), lit(float(self.max_rate)))

        return aggregate(
            sequence(lit(0), lit(len(domain_steps) - 1)),
            lit(self._first_rate),
            apply_step,
        )

    def _descend(self, docs: DataFrame, domains: list[str]) -> DataFrame:
        """Run projected gradient descent and return `docs` with the fitted `rate`."""
        checkpoint = make_rolling_materializer()
        n_domains = len(domains)
        sources = checkpoint(
            _source_totals(docs, lit(1.0), n_domains)
        ).withColumnRenamed("reached", "natural")
        *baseline, total_weight = _domain_totals(
            sources, n_domains, self._source_weight()
        )
        mix_tokens = self.size * sum(baseline)
        targets = self._domain_targets(domains, baseline)
        sources = sources.withColumns(
            {
                "target": self._source_weight() * (mix_tokens / (total_weight or 1)),
                "reached": self._first_rate * col("natural"),
                "steps": array().cast("array<double>"),
            }
        )
        source_error = (col("reached") - col("target")) / greatest("natural", lit(1))
        totals, domain_steps = [self._first_rate * tokens for tokens in baseline], []
        for step_size in islice(cycle(_STEP_SIZES), self.max_steps):
            domain_stats = zip(totals, targets, baseline)
            domain_steps.append(
                [
                    round(step_size * (total - target) / max(tokens, 1), 9)
                    for total, target, tokens in domain_stats
                ]
            )
            steps = array_append("steps", F.round(step_size * source_error, 9)).alias(
                "steps"
            )
            sources = sources.select(
                "group", "natural", "target", steps, col("reached").alias("before")
            )
            with_steps = lookup(docs, sources.select("group", "steps"), ["group"])
            sources = checkpoint(
                _source_totals(with_steps, self._rate(domain_steps), n_domains).join(
                    sources, "group"
                )
            )
            previous_totals = totals
            *totals, source_delta = _domain_totals(
                sources, n_domains, F.abs(col("reached") - col("before"))
            )
            domain_delta = sum(
                abs(new - old) for new, old in zip(totals, previous_totals)
            )
            if max(source_delta, domain_delta) <= self.tolerance * mix_tokens:
                break
        with_steps = lookup(docs, sources.select("group", "steps"), ["group"])
        return with_steps.withColumn("rate", self._rate(domain_steps)).drop("steps")

    def fit(self, posteriors: DataFrame, domains: list[str]) -> DataFrame:
        """Add `rate` and `copies` columns to the output of `DomainClassifier.posteriors`.

        `copies` is the rate after stochastic rounding, using a hash of the document key and `seed`.
        """
        temp_columns = {"tokens": col("n_tokens") * col("rows"), "group": self._group()}
        with_rates = self._descend(
            materialize(posteriors).withColumns(temp_columns), domains
        ).drop(*temp_columns)
        uniform_draw = pmod(xxhash64("key", lit(self.seed)), 1 << 40) / (1 << 40)
        return with_rates.withColumn(
            "copies", floor(col("rate") + uniform_draw).cast("int")
        )

    def rates(self, docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
        """Return `doc_id`, `source`, `n_tokens`, the domain `posterior`, `rate` and `copies` per input row.

        Null text is treated as empty: it adds no tokens, and its rate depends on its source and the priors. Duplicate
        rows all count and get the same rate. Other columns are dropped, and empty input gives an empty result.
        """
        with_rates = self.fit(classifier.posteriors(docs), classifier.domains)
        posterior = map_from_arrays(lit(classifier.domains), "posterior").alias(
            "posterior"
        )
        return explode_repeats(with_rates).select(
            "key.doc_id", "source", "n_tokens", posterior, "rate", "copies"
        )

    def draw(self, docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
        """Resample `docs`, emitting each row `copies` times (see `rates`) and preserving all its columns."""
        copies = self.fit(classifier.posteriors(docs), classifier.domains).select(
            "key", "source", "copies"
        )
        rows = to_keyed_rows(docs).withColumn(
            "source", col("row.source").cast("string")
        )
        repeats = explode(array_repeat(lit(0), "copies"))
        return (
            lookup(rows, copies, ["key", "source"])
            .select("row", repeats)
            .select("row.*")
        )


def train_language_classifier(docs: DataFrame) -> DomainClassifier:
    """Train a classifier with languages as domains, using the documents that have a non-null `lang`."""
    return DomainClassifier.train(docs.select("text", col("lang").alias("domain")))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document sampling rates that reweight sources and languages to the square roots of their shares."""
    docs = read_corpus(spark, data_dir)
    return Mixture().rates(docs, train_language_classifier(docs))
