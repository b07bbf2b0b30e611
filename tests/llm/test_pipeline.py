"""Tests for the corpus pipeline. All documents, insults, duplicates and leaks are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from footfall.session import create_small_dataframe


@pytest.fixture
def data_folder(spark, corpus, folder):
    def write_tables(documents, labels, items):
        tables = {
            "documents": corpus(documents),
            "labels": create_small_dataframe(
                spark, labels, {"doc_id": "long", "toxic": "int"}
            ),
            "benchmark": create_small_dataframe(
                spark, items, {"item_id": "long", "text": "string"}
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write_tables


def test_each_stage_removes_only_its_target_documents(spark, data_folder, prose):
    item = prose(30)
    clean = [(n, prose(100), ("books", "web", None)[n % 3]) for n in range(120)]
    edge_cases = [(120, None, None), (121, "", "web"), (122, prose(3_000), "web")]
    toxic = [
        (n, f"{prose(50)} blockhead {prose(50)} blockhead", "web")
        for n in range(200, 230)
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1].upper(), "web"),
        (301, clean[2][1] + " more", "web"),
    ]
    leaks = [(400, f"{prose(80)} {item} {prose(80)}", "books")]
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 220)]
    rows = [*clean, *edge_cases, *toxic, *duplicates, *leaks, (None, "lost", "web")]
    folder = data_folder(rows, labels, [(1, item)])

    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_df.schema
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    def count_ids(*groups):
        return Counter(row[0] for group in groups for row in group)

    assert id_counts[:3] == [
        count_ids(clean, edge_cases, duplicates, leaks),
        count_ids(clean, edge_cases, leaks),
        count_ids(clean, edge_cases),
    ]
    assert id_counts[3].keys() < id_counts[2].keys()
    assert all(id_counts[3][n] >= 2 for n in range(0, 120, 3))
    assert id_counts[4] == id_counts[3]
    token_ranges = sorted(
        (row.start, row.start + row.n_tokens) for row in docs_df.collect()
    )
    assert [start for start, _ in token_ranges] == [0] + [
        end for _, end in token_ranges[:-1]
    ]


def test_empty_tables_pass_through_all_stages(spark, data_folder):
    report_df = corpus_pipeline.run(spark, data_folder([], [], []))
    assert report_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert report_df.collect() == []
