"""End-to-end tests for the corpus pipeline. The toxic word used here is synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_words,
    sha256,
    table,
    count_row_occurrences,
)


def _write_corpus_folder(
    spark, tmp_path, rows: list[tuple], labels: list[tuple]
) -> str:
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "labels", labels).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (
            n,
            " ".join(random_words(rng, 120, 500)),
            "en",
            "rare" if n % 10 == 0 else "hot",
        )
        for n in range(300)
    ]
    toxic = [
        (1000 + n, " ".join([*random_words(rng, 120, 500), "blorg"]), "en", "hot")
        for n in range(40)
    ]
    exact_duplicates = [
        (2000 + n, clean[0][1].replace(" ", "\n"), "en", "hot") for n in range(150)
    ]
    near_duplicates = [
        (3000 + n, f"{clean[n % 5][1]} addition{n}", "en", "hot") for n in range(30)
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in clean + toxic]
    data_dir = _write_corpus_folder(
        spark,
        tmp_path,
        clean + toxic + exact_duplicates + near_duplicates + EDGE_CASE_ROWS[:-1],
        labels,
    )

    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], data_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    id_counts = [count_row_occurrences(result.select("doc_id")) for result in results]
    removed_ids = [
        {doc_id for (doc_id,) in before - after}
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids[0] == {row[0] for row in toxic}
    assert removed_ids[1] == {row[0] for row in exact_duplicates} | {
        9001,
        9002,
        None,
        9004,
    }
    assert removed_ids[2] == {row[0] for row in near_duplicates}
    source_counts = count_row_occurrences(results[4].select("source"))
    assert source_counts["rare",] > 60 and 190 < source_counts["hot",] < 250
    text_counts = count_row_occurrences(results[4].select("doc_id", "text"))
    expected_digests = {
        (doc_id, sha256(text or "")): count
        for (doc_id, text), count in text_counts.items()
    }
    assert (
        count_row_occurrences(results[5].select("doc_id", "decoded_sha256"))
        == expected_digests
    )


@pytest.mark.parametrize("rows", [[], [(1, "Hello world"), (2, "Hello  world")]])
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, rows):
    result = corpus_pipeline.run(spark, _write_corpus_folder(spark, tmp_path, rows, []))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.select("doc_id", "n_tokens").collect() == [(2, 3)] * bool(rows)
