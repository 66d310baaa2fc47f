"""Exact Jaccard self-join on word shingles, using prefix filtering with the rarest tokens first.

Identical sets are deduplicated into one node. Nodes are joined on their prefix tokens, and each pair is
verified once, under its rarest shared token. Candidate pairs are never materialized as rows:

- Each token is assigned a `home`, the node whose prefix has it at the lowest position. Posting lists with the
  same home are joined together, so a set is shuffled once per home rather than once per token.
- A home's members are split into blocks of bounded size, and each block is joined with itself and the home.
- The blocks of a skewed home (one with several blocks) are then joined pairwise, in tiles distributed across
  the cluster. A tile is pruned if the length and positional filters rule out all its pairs or, when only
  groups are needed, if its members are already connected. Work is thus linear in a text's near-duplicates.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.documents import read_corpus, select_documents
from tillbook.llm.prefix_join import LINK_SCHEMA, find_tile_links
from tillbook.llm.shingles import build_ordered_shingle_sets
from tillbook.operators.components import find_component_roots
from tillbook.operators.joins import lookup, repartition_by_keys
from tillbook.sources.scratch import (
    Materializer,
    freeing_shuffles,
    materialize,
    short_lived,
)

# Fixed cost per set, added to its token count when sizing blocks. Limits the number of small sets per block.
_SET_OVERHEAD = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets (`words` words per shingle) have a Jaccard index >= `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer words is a single shingle,
    and one that is null or has no words matches nothing. Each row is treated as a document regardless of its
    id; null ids sort last when choosing a group's smallest id. Other columns are ignored, and empty input
    gives empty results. Shingles are compared by 57-bit hashes.
    """

    words: int = 5
    threshold: float = 0.8
    block_tokens: int = 1 << 18

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _blocks(self) -> Column:
        return ceil(F.sum(col("size") + _SET_OVERHEAD) / self.block_tokens).alias(
            "blocks"
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        """Return one row per `node` and `home`, with its prefix tokens in that home (`owned`) and its `reach`.

        `reach` is the maximum size of a set that the node can match through one of those tokens.
        """
        rare_count = col("size") - length("tokens") / 8
        nodes = sets.filter(col("node").isNotNull()).select(
            "node", "size", "prefix", rare_count.alias("rare")
        )
        postings = nodes.distinct().select(
            "node", "size", "rare", posexplode("prefix").alias("at", "token")
        )
        postings = postings.select(
            "token", "node", "size", (col("rare") + col("at")).cast("long").alias("at")
        )
        home = F.min(struct("at", "node"))["node"].alias("home")
        homes = (
            postings.groupBy("token")
            .agg(home, count("*").alias("nodes"))
            .filter(col("nodes") > 1)
        )
        numerator, denominator = self._ratio.as_integer_ratio()
        max_match_size = expr(
            f"(size - min(at)) * {numerator + denominator} div {numerator} - size"
        )
        return (
            lookup(postings, homes, ["token"], "inner")
            .groupBy("home", "node", "size")
            .agg(collect_list("token").alias("owned"), max_match_size.alias("reach"))
        )

    def _within_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each member to its block's tile, and replicate the home node to all of its tiles."""
        home_tiles = when(
            col("node") == col("home"), sequence(lit(0), col("blocks") - 1)
        )
        assignments = members.withColumn(
            "tile", explode(home_tiles.otherwise(array("first_block")))
        )
        return assignments.withColumns(
            {
                name: lit(None).cast("int")
                for name in ("side", "first_block", "component")
            }
        )

    def _across_blocks(
        self, skewed_members: DataFrame, checkpoint: Materializer
    ) -> DataFrame:
        """Stratify members of skewed homes, split the strata into new blocks, and assign block pairs to tiles."""
        components = (
            skewed_members.filter(col("component").isNotNull())
            .groupBy("home", "component")
            .agg(self._blocks())
        )
        large_components = components.filter(col("blocks") > 1).select(
            "home", "component", col("component").alias("mass")
        )
        # Two sets can satisfy each other's size bound (`reach`) only if their slacks sum to at least -1.
        slack = floor(25 * log(col("reach") / col("size"))).alias("slack")
        stratified = checkpoint(
            lookup(skewed_members, large_components, ["home", "component"]).withColumn(
                "stratum", struct("mass", slack)
            )
        )
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        strata = stratified.groupBy("home", "stratum").agg(self._blocks(), *size_bounds)
        left, right = (
            strata.select("home", struct("*").alias(name)) for name in ("a", "b")
        )
        pairs = checkpoint(
            left.join(right, "home").filter(
                (col("a.size") <= col("b.reach"))
                & (col("b.size") <= col("a.reach"))
                & (col("a.stratum.slack") + col("b.stratum.slack") >= -1)
                & coalesce(col("a.stratum.mass") != col("b.stratum.mass"), lit(True))
            )
        )
        candidates = lookup(
            stratified,
            pairs.withColumn("stratum", col("a.stratum")),
            ["home", "stratum"],
            "inner",
        )
        assignments = candidates.withColumn(
            "block", explode(sequence(lit(0), col("b.blocks") - 1))
        )
        own_block = struct(
            "stratum", pmod(xxhash64("node"), col("a.blocks")).alias("block")
        )
        other_block = struct("b.stratum", "block")
        tile = array(least(own_block, other_block), greatest(own_block, other_block))
        return assignments.withColumns(
            {
                "tile": tile,
                "side": when(own_block != other_block, own_block < other_block),
            }
        )

    def _links(
        self, sets: DataFrame, assignments: DataFrame, spanning: bool
    ) -> DataFrame:
        tokens = (
            sets.select("node", "tokens")
            .filter(col("node").isNotNull())
            .dropDuplicates(["node"])
        )
        assignments = assignments.select(
            "home", "tile", "node", "size", "owned", "side", "first_block", "component"
        )
        tiles = repartition_by_keys(
            lookup(assignments, tokens, ["node"], "inner"), "home", "tile"
        ).groupBy("home", "tile")
        ratio = self._ratio
        return tiles.applyInArrow(
            lambda tile: find_tile_links(tile, ratio, spanning), LINK_SCHEMA
        )

    def _join(
        self, sets: DataFrame, checkpoint: Materializer, spanning: bool
    ) -> DataFrame:
        """Return all links between nodes or, with `spanning`, enough to give the same connected components."""
        members = checkpoint(self._members(sets))
        skewed_homes = checkpoint(
            members.groupBy("home").agg(self._blocks()).filter(col("blocks") > 1)
        )
        members = lookup(members, skewed_homes, ["home"]).fillna(1, "blocks")
        members = members.withColumn(
            "first_block", pmod(xxhash64("node"), col("blocks"))
        )
        links = checkpoint(self._links(sets, self._within_blocks(members), spanning))
        if skewed_homes.isEmpty():
            return links
        skewed_members = members.filter(
            (col("blocks") > 1) & (col("node") != col("home"))
        )
        if spanning:
            links = find_component_roots(
                links.select("node", "other")
            ).withColumnRenamed("root", "other")
            skewed_members = lookup(skewed_members, links, ["node"]).withColumn(
                "component", coalesce("other", "node")
            )
        else:
            skewed_members = skewed_members.withColumn(
                "component", lit(None).cast("binary")
            )
        cross_block_links = checkpoint(
            self._links(sets, self._across_blocks(skewed_members, checkpoint), spanning)
        )
        return links.unionByName(cross_block_links.select(links.columns))

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key` and set `size`, with the key of its group's representative as `leader`."""
        with freeing_shuffles(docs.sparkSession), short_lived(
            docs.sparkSession
        ) as checkpoint:
            sets = checkpoint(build_ordered_shingle_sets(docs, self.words, self._ratio))
            roots = find_component_roots(
                self._join(sets, checkpoint, spanning=True).select("node", "other")
            )
            return materialize(_with_group_leader(sets, roots))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component."""
        grouped = self._with_leaders(docs).select("key.doc_id", "size", "leader.doc_id")
        return grouped.toDF("doc_id", "n_shingles", "component_id")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each group and all its columns."""
        leaders = self._with_leaders(docs).filter(col("key") == col("leader"))
        return select_documents(docs, leaders.select("key").distinct())

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct sets, and a mapping from each row's `doc_id` to its `set_id`.

        A set is identified by the smallest id among its documents. Each link has a `set_id`, a larger
        `other_set_id`, and the sizes of their intersection (`shared`) and union (`united`).
        """
        with freeing_shuffles(docs.sparkSession), short_lived(
            docs.sparkSession
        ) as checkpoint:
            sets = checkpoint(build_ordered_shingle_sets(docs, self.words, self._ratio))
            members = materialize(
                _with_group_leader(
                    sets, sets.select("node", col("node").alias("root")).limit(0)
                )
            )
            set_ids = (
                members.filter(col("node").isNotNull())
                .select("node", "leader.doc_id")
                .distinct()
            )
            links = lookup(
                self._join(sets, checkpoint, spanning=False),
                set_ids.toDF("node", "one"),
                ["node"],
            )
            endpoints = array_sort(array("one", "two"))
            set_pairs = lookup(links, set_ids.toDF("other", "two"), ["other"]).select(
                endpoints[0].alias("set_id"),
                endpoints[1].alias("other_set_id"),
                "shared",
                "united",
            )
            return materialize(set_pairs), members.select(
                "key.doc_id", col("leader.doc_id").alias("set_id")
            )


def _with_group_leader(sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `leader` column with the smallest key per root. A node missing from `roots` is its own root."""
    rows = sets.select("key", "size", "node")
    with_roots = lookup(rows.filter(col("node").isNotNull()), roots, ["node"])
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    leaders = with_roots.groupBy("root").agg(
        F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("leader")
    )
    singletons = rows.filter(col("node").isNull()).withColumn("leader", col("key"))
    return singletons.unionByName(lookup(with_roots, leaders, ["root"]).drop("root"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.85."""
    return JaccardJoin(words=4, threshold=0.85).groups(read_corpus(spark, data_dir))
