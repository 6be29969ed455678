"""Integration tests for the jobs that read a data directory and for the corpus pipeline."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from rxlake.llm.embedding_dedup import embedding_groups
from rxlake.llm.language_id import predict_document_languages
from rxlake.llm.mixing import source_mix
from rxlake.llm.near_dedup import near_duplicate_documents
from rxlake.llm.piece_encoding import encoded_documents, load_codec
from rxlake.llm.quality import quality_by_rules, compute_quality_scores
from rxlake.llm.sharding import build_shard_manifest
from rxlake.llm.substring_dedup import repeated_passages
from rxlake.llm.toxicity import toxicity_severity
from rxlake.sources.scratch import ScratchScope, materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_labels_df,
    make_edge_case_texts,
    random_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    rows_of,
    run_job,
    run_reference_query,
)


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_column_by_id(data_dir, table, column):
    return {row["doc_id"]: row[column] for row in read_rows(data_dir, table)}


@pytest.mark.parametrize(
    "job", [embedding_groups, near_duplicate_documents, repeated_passages]
)
def test_job_matches_reference_query(spark, sample_dir, job):
    assert_same_rows(
        run_job(spark, job, sample_dir), run_reference_query(sample_dir, job.__name__)
    )


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    rows = rows_of(predict_document_languages(spark, sample_dir))
    true_labels = read_column_by_id(sample_dir, "documents", "lang")
    held_out = [row for row in rows if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in true_labels if assign_fold(doc_id, 4) == 2
    }
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.98 * len(held_out)

    masked_lang = expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", masked_lang
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(rows_of(predict_document_languages(spark, str(tmp_path))), rows)


def test_predicts_held_out_quality_without_label_leakage(spark, sample_dir, tmp_path):
    rows = rows_of(compute_quality_scores(spark, sample_dir))
    true_labels = read_column_by_id(sample_dir, "labels", "quality")
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in true_labels]
    assert sum(
        row["predicted"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.95 * len(held_out)

    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_quality = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_same_rows(rows_of(compute_quality_scores(spark, str(tmp_path))), rows)


def test_quality_rules_agree_with_unseen_labels(spark, large_sample_dir):
    true_labels = read_column_by_id(large_sample_dir, "labels", "quality")
    predictions = rows_of(
        quality_by_rules(spark, large_sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["kept"]) for row in predictions
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
    )


def test_shard_manifest_records_size_and_checksum_of_every_document(spark, sample_dir):
    manifest = rows_of(build_shard_manifest(spark, sample_dir))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest} == {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    assert {row["shard"] for row in manifest} == set(range(40))


@pytest.mark.parametrize("job", [toxicity_severity, source_mix, encoded_documents])
def test_job_covers_every_document(spark, sample_dir, job):
    assert {row["doc_id"] for row in rows_of(job(spark, sample_dir))} == set(
        read_column_by_id(sample_dir, "documents", "lang")
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    # "zyxxle" is a synthetic placeholder for a toxic word.
    clean_texts = [random_prose(rng, 100) for _ in range(60)]
    toxic_texts = [f"{random_prose(rng, 100)} zyxxle zyxxle" for _ in range(21)]
    passage = random_prose(rng, 60)
    duplicate_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{random_prose(rng, 90)}\n{passage}",
        passage,
    ]
    texts = [
        *clean_texts,
        *toxic_texts,
        *duplicate_texts,
        *make_edge_case_texts(rng),
        "no id",
    ]
    ids = [*range(len(texts) - 1), None]
    sources = ["rare"] * 2 + [None] * 30 + ["web"] * (len(texts) - 32)
    extra_columns = ("toxic", "kept", "n_words", "kept_text", "epoch")
    docs = with_conflicting_columns(
        documents(spark, texts, ids, source=sources), *extra_columns
    )
    docs.union(docs.filter("doc_id = 5")).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, "toxic", [0] * 60 + [1] * 20).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    outputs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    non_toxic, near_deduped, substring_deduped, mixed, encoded = map(
        rows_of, outputs[1:]
    )

    def count_by_id(rows):
        return Counter(row["doc_id"] for row in rows)

    assert set(ids) - set(count_by_id(non_toxic)) == set(range(60, 81))
    assert count_by_id(non_toxic) - count_by_id(near_deduped) == {5: 1, 81: 1, 82: 1}
    assert count_by_id(near_deduped) - count_by_id(substring_deduped) == {84: 1}
    expected = dict(zip(ids, texts)) | {83: texts[83].removesuffix(passage)}
    assert all(row["text"] == expected[row["doc_id"]] for row in substring_deduped)
    assert all(
        row["n_chars"] == len(row["text"])
        for row in substring_deduped
        if row["text"] is not None
    )
    assert count_by_id(mixed)[0] == 4 and count_by_id(encoded) == count_by_id(mixed)
    decoder = load_codec(spark).original
    assert all(
        decoder.decode(row["token_ids"] or []) == (expected[row["doc_id"]] or "")
        for row in encoded
    )
    assert_conflicting_columns_preserved(encoded, *extra_columns)


def test_encode_renames_input_columns_that_conflict_with_its_output(spark):
    input_columns = ("token_ids", "N_Tokens", "round_trip", "parity", "input_parity")
    (row,) = rows_of(
        corpus_pipeline.encode(
            spark,
            with_conflicting_columns(documents(spark, ["word"]), *input_columns),
            "",
        )
    )
    expected_columns = (
        "input_token_ids",
        "input_N_Tokens",
        "input_round_trip",
        "input_input_parity",
        "input_parity",
    )
    assert_conflicting_columns_preserved([row], *expected_columns)
    assert (row["n_tokens"], row["parity"]) == (1, True)


def test_pipeline_handles_empty_input_and_drops_intermediate_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, "toxic", []).write.parquet(f"{tmp_path}/labels.parquet")
    with ScratchScope() as scope:
        assert (
            corpus_pipeline.run(spark, str(tmp_path))
            .select("doc_id", "token_ids")
            .collect()
            == []
        )
        assert len(scope.tables) == 1
