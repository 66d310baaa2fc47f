"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, Spark counts the hashes per host, and a subtree that recurs on many of a
host's pages is removed from all of them (Gibson et al., 2005). This detects menus, notices and footers in any
markup. Adverts and comments vary between pages, so they are removed by tag and name rather than by frequency.
Counting shuffles only hashes and never collects a host's pages into a single task.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_extract,
    struct,
)

from tillbook.llm.arrays import split_batches
from tillbook.llm.documents import read_corpus, sanitise_text
from tillbook.llm.markup import ARTICLE, UNMARKED, Page
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

MIN_PAGES = 4
MIN_SHARE = 0.5
MIN_ARTICLE_SHARE = 0.8

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    return pages.select(
        col("page_id").cast("long"),
        "url",
        sanitise_text("html").alias("html"),
        host.alias("host"),
    )


def _fingerprints(page: Page) -> tuple[bytes, list[bytes]]:
    """Return a digest of the page's innermost region, used to deduplicate articles, and its subtree digests."""
    region = max((block.region for block in page.blocks), default=UNMARKED)
    content = "\n".join(block.text for block in page.blocks if block.region == region)
    return xxhash.xxh3_128_digest(content.encode()), sorted(
        {subtree.digest for subtree in page.subtrees}
    )


def _main_text(
    page: Page, template: Mapping[bytes, float], min_article_share: float
) -> str:
    depth_deltas = [0] * (len(page.blocks) + 1)
    for digest, start, end in page.subtrees:
        if digest in template and (
            page.blocks[start].region != ARTICLE
            or template[digest] >= min_article_share
        ):
            depth_deltas[start] += 1
            depth_deltas[end] -= 1
    remaining = [
        block
        for block, template_depth in zip(page.blocks, accumulate(depth_deltas))
        if not template_depth
    ]
    region = max((block.region for block in remaining), default=UNMARKED)
    return "\n".join(
        block.text
        for block in remaining
        if block.region == region and (region == ARTICLE or not block.mostly_links)
    )


def detect_site_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each `host` with its `template`: the subtrees found on at least `min_pages` and `min_share` of its pages.

    A template maps each subtree digest to the share of pages containing it. Its size is at most the mean number
    of subtrees per page divided by `min_share`. Pages are deduplicated by content, so copies of an article are
    never mistaken for a template.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            content_digests, subtree_digests = zip(
                *(_fingerprints(Page(html)) for html in batch["html"].to_pylist())
            )
            subtrees = pa.array(subtree_digests, pa.list_(pa.binary()))
            yield pa.record_batch(
                {
                    "host": batch["host"],
                    "content": pa.array(content_digests),
                    "digests": subtrees,
                }
            )

    pages_with_host = (
        _with_hosts(pages).filter(col("host").isNotNull()).select("host", "html")
    )
    fingerprints = pages_with_host.mapInArrow(
        fingerprint_batches, "host string, content binary, digests array<binary>"
    )
    unique_pages = fingerprints.groupBy("host", "content").agg(
        F.min("digests").alias("digests")
    )
    # Append a null sentinel digest to every page, so that its count gives the host's page count.
    digest = explode(array_append("digests", lit(None).cast("binary"))).alias("digest")
    counts = unique_pages.select("host", digest).groupBy("host", "digest").count()
    recurring = materialize(counts.filter(col("count") >= min_pages))
    page_counts = recurring.filter(col("digest").isNull()).select(
        "host", col("count").alias("pages")
    )
    shares = lookup(recurring.dropna(), page_counts, ["host"]).withColumn(
        "share", col("count") / col("pages")
    )
    template = map_from_entries(collect_list(struct("digest", "share")))
    return materialize(
        shares.filter(col("share") >= min_share)
        .groupBy("host")
        .agg(template.alias("template"))
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    min_article_share: float = MIN_ARTICLE_SHARE,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` (in code points) for every row, regardless of its id.

    `templates` is the output of `detect_site_templates`, computed from `pages` by default. Articles quote each
    other, so a subtree inside an <article> is removed only if its share is at least `min_article_share`. The text
    comes from the remaining articles, falling back to <main> and then to the whole page. Outside articles, link
    lists are also removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. Null html yields empty text. Pages without a host have no template. Other columns are dropped.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html"):
            rows = zip(batch["html"].to_pylist(), batch["template"].to_pylist())
            texts = [
                _main_text(Page(html), dict(template or ()), min_article_share)
                for html, template in rows
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.utf8())
            )

    joined_df = lookup(
        _with_hosts(pages),
        detect_site_templates(pages) if templates is None else templates,
        ["host"],
    )
    texts = joined_df.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing its site's template and other boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
