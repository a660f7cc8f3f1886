"""End-to-end tests of the pipeline and the standard queries against on-disk tables."""

import hashlib
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spindlecast.llm import queries
from spindlecast.workspace import materialize
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import documents, apply_random_edits, junk, prose, with_insults
from tests.llm.test_tokens import BYTE_BPE_FILE, TIKTOKEN_FILE, library

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_removes_only_the_content_it_targets(spark, tmp_path):
    rng = random.Random(14)
    generators = dict(enumerate([prose, prose, prose, junk, with_insults] * 80))
    texts = {
        doc_id: gen(rng, rng.randint(80, 200)) for doc_id, gen in generators.items()
    }
    labels = [
        (n, int(gen is not junk), int(gen is with_insults))
        for n, gen in generators.items()
        if n < 300
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    unique_text = prose(rng, 300)
    texts |= {
        500: texts[0],
        501: apply_random_edits(rng, texts[1], 1),
        502: f"{unique_text}\n{texts[2]}",
    }
    texts |= {503: None, 504: "", 505: prose(rng, 20_000), None: prose(rng, 100)}
    dropped_by_stage = {
        "quality": {503, 504, *(n for n, gen in generators.items() if gen is junk)},
        "toxicity": {n for n, gen in generators.items() if gen is with_insults},
        "near_duplicates": {500, 501},
        "repeated_passages": set(),
    }

    docs, remaining_ids = documents(spark, [*texts.items(), (5, texts[5])]), set(texts)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        remaining_ids -= dropped_by_stage[name]
        assert docs.dtypes == input_df.dtypes
        duplicate_ids = [5] if 500 in remaining_ids else []
        assert Counter(row.doc_id for row in docs.collect()) == Counter(
            [*remaining_ids, *duplicate_ids]
        )
    texts[502] = f"{unique_text}\n"
    assert all(
        r.text == texts[r.doc_id] and r.n_chars == len(r.text) for r in docs.collect()
    )
    assert {
        segment.doc_id for segment in pack(spark, docs, str(tmp_path)).collect()
    } == remaining_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_by_product, queries.NEAREST_BY_PRODUCT_SQL),
        (queries.jaccard_groups, queries.JACCARD_GROUPS_SQL),
    ],
    ids=["products", "jaccard"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    assert_same_rows(query(spark, sample_folder), run_sql(sql, sample_folder))


def test_token_checksums_match_reference_tokenizers(spark, sample_folder):
    def serialize_ids(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    expected_stored = []
    expected_encoded = []
    offset = 0
    for row in (
        pq.read_table(f"{sample_folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        doc_id, text = row["doc_id"], row["text"] or ""
        ids = [*library(BYTE_BPE_FILE)(text), 0]
        expected_stored.append(
            (doc_id, offset, len(ids), zlib.crc32(serialize_ids(ids)))
        )
        offset += len(ids)
        ids = library(TIKTOKEN_FILE)(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (serialize_ids(ids), text.encode())
        )
        expected_encoded.append((doc_id, len(ids), *digests))
    assert (
        sorted(queries.stored_token_ids(spark, sample_folder).collect())
        == expected_stored
    )
    assert (
        sorted(queries.bpe_round_trip(spark, sample_folder).collect())
        == expected_encoded
    )


@pytest.mark.parametrize(
    ("query", "right"),
    [
        (queries.quality_scores, "int(kept) = quality"),
        (queries.toxicity_scores, "predicted = toxic"),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_accuracy_on_held_out_labels(spark, query, right):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = query(spark, str(data_dir)).filter("held_out").join(labels, "doc_id")
    assert held_out_df.selectExpr(f"avg(int({right}))").first()[0] >= 0.97
