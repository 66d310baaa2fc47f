"""A domain classifier made of built-in expressions alone: multinomial naive Bayes over hashed words."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.documents import document_key, sanitise_text
from tillbook.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_DOMAINS = 32
WORD_BUCKETS = 1 << 16

# The domain or source that stands for all those without an entry of their own.
OTHER_DOMAIN = "(other)"


def _explode_words() -> Column:
    """Each `word` of a text by `position`. There is always one at position 0, which may be empty."""
    return posexplode(split(sanitise_text(), r"\s+")).alias("position", "word")


def _word_bucket() -> Column:
    return when(col("word") != "", pmod(xxhash64("word"), WORD_BUCKETS)).alias("bucket")


def _domain_index(names: list[str], name: Column) -> Column:
    """The place, from 0, of `name` among `names`, or else that of `OTHER`."""
    listed = array_position(lit(names), name)
    return (
        when(listed > 0, listed - 1)
        .otherwise(names.index(OTHER_DOMAIN) if OTHER_DOMAIN in names else None)
        .cast("int")
    )


@dataclass(frozen=True)
class DomainClassifier:
    """The `domains` with their `log_priors`, and per word `bucket` its log `likelihoods` under each."""

    domains: list[str]
    log_priors: list[float]
    words: DataFrame

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_domains: int = MAX_DOMAINS,
    ) -> "DomainClassifier":
        """Learn from a table of `text` and `domain`, ignoring rows without a domain.

        About `max_examples` texts are used at most, in equal parts per domain and chosen by their hashes. A
        chosen text teaches its words once, however many copies it has. Domains beyond the `max_domains` largest
        are learnt together as `OTHER`, which is also the only domain if there are no labels.
        """
        labelled = labelled.select("text", col("domain").cast("string")).dropna(
            subset="domain"
        )
        largest = (
            labelled.rollup("domain")
            .count()
            .orderBy(desc("count"), "domain")
            .limit(max_domains + 1)
        )
        sizes = dict(largest.collect())
        rest = sizes.pop(None, 1) - sum(sizes.values())
        if rest:
            sizes[OTHER_DOMAIN] = sizes.get(OTHER_DOMAIN, 0) + rest
        domains = sorted(sizes)
        labelled = labelled.withColumn("domain", _domain_index(domains, col("domain")))
        chance = lit(
            [max_examples / len(domains) / sizes[domain] for domain in domains]
        )[col("domain")]
        sample = labelled.filter(
            pmod(xxhash64(sanitise_text()), 1 << 40) < chance * (1 << 40)
        ).distinct()
        per_domain = array(
            *(count_if(col("domain") == at) + 0.5 for at in range(len(domains)))
        )
        buckets = (
            sample.select("domain", _explode_words())
            .select("domain", _word_bucket())
            .dropna()
        )
        counts = materialize(buckets.groupBy("bucket").agg(per_domain.alias("counts")))
        totals = counts.agg(
            *(F.sum(col("counts")[at]) for at in range(len(domains)))
        ).first()
        likelihoods = array(
            *(log(col("counts")[at] / (total or 1)) for at, total in enumerate(totals))
        )
        priors = [math.log(sizes[domain] / sum(sizes.values())) for domain in domains]
        return cls(
            domains, priors, counts.select("bucket", likelihoods.alias("likelihoods"))
        )

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Per document `key` and `source`: its `rows`, its `n_tokens` in words, and a `posterior` by domain.

        Words aren't independent evidence, so their summed log-likelihood is divided by the root of their
        number, which leaves short and mixed texts between domains. A text without words gets the priors.
        """
        places = range(len(self.domains))
        keyed = docs.select(
            document_key().alias("key"),
            col("source").cast("string").alias("source"),
            "text",
        )
        words = keyed.select("key.*", "source", "text").select(
            "doc_id", "text_hash", "source", _explode_words()
        )
        sums = (
            words.withColumn("bucket", _word_bucket())
            .join(broadcast(self.words), "bucket", "left")
            .groupBy("doc_id", "text_hash", "source")
            .agg(
                count_if(col("position") == 0).alias("rows"),
                count("bucket").alias("words"),
                *(
                    F.sum(col("likelihoods")[at]).alias(f"evidence_{at}")
                    for at in places
                ),
            )
        )
        damping = sqrt(col("words") * col("rows"))
        evidence = [zeroifnull(try_divide(f"evidence_{at}", damping)) for at in places]
        scores = array(*(evidence[at] + self.log_priors[at] for at in places))
        odds = transform("scores", lambda score: exp(score - array_max("scores")))
        return (
            sums.withColumn("scores", scores)
            .withColumn("odds", odds)
            .select(
                struct("doc_id", "text_hash").alias("key"),
                "source",
                "rows",
                expr("words div rows").alias("n_tokens"),
                transform(
                    "odds", lambda own: own / sum(col("odds")[at] for at in places)
                ).alias("posterior"),
            )
        )
