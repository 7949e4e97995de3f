"""Five-stage pipeline that turns raw documents into packed token sequences for training.

Every stage takes (spark, docs, sf_dir). All but the last preserve the input columns, including extra columns of any
name; the last ignores extra columns. All stages process full texts of any length and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.language import fit_language_identifier
from holdfast.llm.pii import redact_personal_data
from holdfast.llm.queries import pack_documents, prepare_for_text_processing
from holdfast.sources.tables import table_path
from holdfast.sources.workspace import Workspace


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on `lang` and drop texts that are null, have no letters or match no language."""
    docs = prepare_for_text_processing(docs)
    predictions_df = fit_language_identifier(docs, cross_fit=True).identify(
        _select_with_row_struct(docs, "text")
    )
    return predictions_df.where("NOT rejected").select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each cluster of exact and near duplicates, and deduplicate identical rows."""
    return drop_near_duplicates(prepare_for_text_processing(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact_personal_data(prepare_for_text_processing(docs))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the input's word count, with round-robin source weights 1, 2, 3 and the null source ordered last.

    A document appears up to three times with its original `doc_id`. Documents without words are dropped.
    """
    sized_df = mixing.with_size_and_quality(
        _select_with_row_struct(
            prepare_for_text_processing(docs), "doc_id", "source", "text"
        )
    )
    return mixing.explode_epochs(
        mixing.mix_sources(
            sized_df.drop("text"), mixing.assign_round_robin_weights(docs)
        )
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its `ids` and `loss_mask`.

    Each occurrence of a repeated document is packed separately. Null text is treated as empty.
    """
    return pack_documents(prepare_for_text_processing(docs), with_tokens=True)


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", mask_personal_data),
    ("source_mix", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet for the next to read."""
    workspace = Workspace(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = workspace.table(name).replace(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full input row as a `row` struct, so operator outputs cannot overwrite its columns."""
    return docs.select(*columns, F.struct("*").alias("row"))
