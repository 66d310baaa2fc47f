"""Pipeline that turns raw documents into a filtered, deduplicated, rebalanced and tokenised training corpus.

Each stage takes (spark, docs, sf_dir), and all but the last return rows of `docs` with the same schema. IDs
may be null or duplicated, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.copies import drop_exact_duplicates
from tillbook.llm.documents import read_corpus
from tillbook.llm.jaccard import JaccardJoin
from tillbook.llm.mixing import Mixture, train_language_classifier
from tillbook.llm.tokenizer import ByteLevelBpe, token_digests
from tillbook.llm.toxicity import drop_toxic, train_toxicity_from_folder
from tillbook.sources.scratch import materialize, short_lived


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_from_folder(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources and languages in proportion to the square roots of their original shares."""
    return Mixture().draw(docs, train_language_classifier(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed `token_ids`, token count, and digests of the tokens and the decoded text."""
    return token_digests(ByteLevelBpe.load().round_trip(docs), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with short_lived(spark) as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
