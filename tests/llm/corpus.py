"""Small synthetic corpora and reference implementations of the corpus operators."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df
from tillbook.llm.documents import CORPUS_TABLES
from tillbook.specs import sql_spec

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row shard score place size node chunk word position bucket rate copies col host count".split()

# Null and duplicate IDs, duplicate rows, blank texts, special characters, and very long words and texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one text under this id"),
    (9005, "and another text under it"),
    (-9006, "nul\x00byte no break \x1c İß 😀 中文 é end"),
    (9007, "x" * 70_000),
    (2**63 - 1, " ".join(f"long{n}" for n in range(150_000))),
]


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a corpus table from tuples of leading column values, and add the `CONFLICTING_COLUMNS`."""
    schema = StructType.fromDDL(CORPUS_TABLES[name])
    df = make_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents table from (doc_id, text) tuples, optionally followed by lang and source."""
    return table(spark, "documents", rows)


def count_row_occurrences(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def run_reference_sql(query_name: str, data_dir: str) -> Counter:
    """Run the named SQL query in DuckDB on the corpus tables in `data_dir` and return its rows as a multiset."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        return Counter(connection.sql(sql_spec(query_name)).fetchall())


def sha256(data: str | bytes) -> str:
    """Return the SHA-256 hex digest of bytes or UTF-8 encoded text."""
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000, prefix: str = "w"
) -> list[str]:
    """Generate `length` random words from a vocabulary of the given size."""
    return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(length)]


def shingle_set(text: str | None, width: int) -> frozenset:
    """Return the distinct `width`-word shingles. A shorter, non-blank text yields a single shingle."""
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_set_pairs(
    sets: set[frozenset], threshold: str
) -> list[tuple[frozenset, frozenset]]:
    """Return all pairs of sets with a Jaccard similarity of at least `threshold`."""
    overlaps = (
        (left, right, len(left & right)) for left, right in combinations(sets, 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    ]


def expected_groups(rows: list[tuple], width: int, threshold: str) -> Counter:
    """Return each row's ID, shingle count and the smallest ID in its connected component."""
    shingle_sets = [shingle_set(text, width) for _, text, *_ in rows]
    components = {shingles: {shingles} for shingles in shingle_sets}
    for left, right in find_similar_set_pairs(set(shingle_sets), threshold):
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    ids_by_component = defaultdict(set)
    for (doc_id, *_), shingles in zip(rows, shingle_sets):
        ids_by_component[id(components[shingles])] |= {doc_id} - {None}
    return Counter(
        (
            doc_id,
            len(shingles),
            (
                min(ids_by_component[id(components[shingles])], default=None)
                if shingles
                else doc_id
            ),
        )
        for (doc_id, *_), shingles in zip(rows, shingle_sets)
    )
