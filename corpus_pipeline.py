"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
return the same columns as their input. Null, empty and very long texts are handled as documented by each stage's
operator, extra columns pass through regardless of name, and empty input produces empty output. Only the last stage
adds columns; see `encode` for how it resolves name conflicts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length
from pyspark.sql.types import StructType

from rxlake.llm.batches import rename_conflicting_columns, apply_preserving_columns
from rxlake.llm.mixing import mix_sources
from rxlake.llm.near_dedup import drop_near_duplicates
from rxlake.llm.piece_encoding import ENCODED_SCHEMA, encode_texts, load_codec
from rxlake.llm.substring_dedup import remove_repeated_passages
from rxlake.llm.toxicity import fit_severity_model
from rxlake.sources.scratch import ScratchScope, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents in `sf_dir` and drop the documents it flags as toxic."""
    corpus = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_severity_model(corpus, labels)
    return apply_preserving_columns(
        docs, lambda df: model.score(df).filter(~col("toxic")), "text"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35+ words from `text` and update `n_chars`. Drop documents that lose every word."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        cleaned = remove_repeated_passages(df).filter(
            (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
        )
        return cleaned.withColumns(
            {"text": col("kept_text"), "n_chars": length("kept_text").cast("long")}
        )

    return apply_preserving_columns(
        docs, deduplicate_passages, "doc_id", "text", "n_chars"
    )


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their temperature-scaled weights. A document appears once for each time it is sampled."""
    return apply_preserving_columns(docs, mix_sources, "doc_id", "text", "source")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece token ids and flag whether they decode back to the original.

    Input columns that conflict with an output column are prefixed with `input_`. The stage fails rather than emit
    ids that differ from those of the SentencePiece library.
    """
    docs = rename_conflicting_columns(docs, StructType.fromDDL(ENCODED_SCHEMA).names)
    return encode_texts(docs, load_codec(spark), strict=True).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", draw_mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory, then all earlier outputs are deleted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with ScratchScope() as scope:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            scope.keep_only(docs)
        return scope.hand_on(docs)
