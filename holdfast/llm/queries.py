"""Queries that run each corpus operator on the full `documents` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import mixing, packing, pii
from holdfast.llm.filter_audit import audit_filters, standard_filters
from holdfast.llm.frames import filter_by_keys
from holdfast.llm.host_rules import apply_host_rules
from holdfast.llm.jaccard import near_duplicate_groups
from holdfast.llm.language import fit_language_identifier
from holdfast.llm.quality import fit_quality
from holdfast.llm.token_store import read_token_store, write_token_store
from holdfast.llm.tokenizing import Encoder
from holdfast.llm.toxicity import fit_toxicity
from holdfast.llm.vocabulary import Vocabulary
from holdfast.llm.word_table import decode_documents, encode_documents
from holdfast.runtime import materialize, new_scratch_path, spread
from holdfast.sources.tables import table_path

CHAT_LIMITS = packing.PackingLimits(tokens=2048, segments=8, loss_tokens=1536)

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return prepare_for_text_processing(
        spark.read.parquet(table_path(data_dir, "documents"))
    )


def prepare_for_text_processing(docs: DataFrame) -> DataFrame:
    """Partition a stored table across all cores, and set a small Arrow batch size unless the session has one set."""
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, "2m")
    return spread(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the confirmed toxic documents, holding out 20%.

    Labels of 0 are only used to estimate the class prior. Duplicate texts count once, both for the prior and in
    training. A document with a null label is treated as unlabelled, and labels with a null or unknown id are ignored.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = _read_training_labels(spark, data_dir, held_out)
    toxic_docs = filter_by_keys(docs, labels.where("toxic = 1").select("doc_id"))
    model = fit_toxicity(
        toxic_docs, docs.where(~held_out), prior=_estimate_toxic_prior(docs, labels)
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the corpus, holding out 25%."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = fit_language_identifier(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    sized_docs = mixing.with_size_and_quality(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    sized_docs = materialize(sized_docs.drop("text"))
    mixed_docs = mixing.mix_sources(
        sized_docs, mixing.assign_round_robin_weights(sized_docs), cut_last=True
    )
    return mixed_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "n_copies",
        "source",
        "quality",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each document piece."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_tokens: bool = False
) -> DataFrame:
    """Build the packing plan of `packed_pieces` for any documents, with a checksum of each piece's token ids.

    `with_tokens` also keeps the `ids` and `loss_mask` columns, which `packing.assemble_sequences` concatenates and pads.
    """
    examples = packing.build_document_examples(
        docs, Encoder.load("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    token_cols = ["ids", "loss_mask"] if with_tokens else []
    pieces = packing.split_examples(examples).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "n_loss", *token_cols
    )
    return packing.assign_pieces_to_sequences(pieces).drop("n_loss")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the `conversations` table into padded training sequences, with loss on the assistant's turns only."""
    turns = prepare_for_text_processing(
        spark.read.parquet(table_path(data_dir, "conversations"))
    )
    pieces = packing.build_conversation_pieces(
        turns, Encoder.load("byte_bpe_50k.json"), end_id=0, limits=CHAT_LIMITS
    )
    return packing.assemble_sequences(
        packing.assign_pieces_to_sequences(pieces, CHAT_LIMITS),
        pad_id=0,
        limits=CHAT_LIMITS,
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and checksum."""
    store_dir = new_scratch_path(spark)
    encoder = Encoder.load("word_bpe_49k.json", cached_words=2_000_000)
    write_token_store(read_documents(spark, data_dir), store_dir, encoder, end_id=2)
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the host rules with `source` as the host, returning each document's structure counts and `kept` flag."""
    results = apply_host_rules(read_documents(spark, data_dir), host=F.col("source"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [recogniser.kind for recogniser in pii.BASE_RECOGNISERS]
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels, holding out 20%.

    The text's size class is the only metadata feature, to avoid bias towards any language or source.
    """
    size_class = F.floor(
        F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    ).alias("size_class")
    docs = read_documents(spark, data_dir).select("doc_id", "text", size_class)
    held_out = _in_fold(0, of=5)
    model = fit_quality(
        docs, _read_training_labels(spark, data_dir, held_out), metadata=["size_class"]
    )
    return _select_predictions(model.score(docs), held_out, threshold=0.3)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded text."""
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    encoded = encode_documents(read_documents(spark, data_dir), vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    return (
        decode_documents(encoded, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per language and step for all 120 orderings of four text filters and exact deduplication."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return audit_filters(read_documents(spark, data_dir), labels, standard_filters())


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, so other systems can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, held_out: Column
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).where(
        F.col("doc_id").isNotNull() & ~held_out
    )


def _estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts that are toxic. Conflicting labels on duplicates are averaged."""
    labelled_docs = docs.select("doc_id", F.xxhash64("text").alias("digest")).join(
        labels, "doc_id"
    )
    return (
        labelled_docs.groupBy("digest")
        .agg(F.avg("toxic").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
        or 0.0
    )


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
