"""Store a corpus as compressed token files with random access to documents (see `seekable` for the format).

    FOLDER/tokens/*.zst    token files, each covering an ascending `doc_id` range
    FOLDER/manifest/       Parquet manifest with one row per file

Each task attempt writes uniquely named files, and a file is part of the store only if the manifest lists it. Spark
commits the manifest last, so lost executors and speculative tasks can at worst leave orphan files behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm.arrays import run_start_mask
from holdfast.llm.frames import broadcast_object, get_shuffle_partitions
from holdfast.llm.seekable import TokenFile, write_token_file
from holdfast.llm.text import slice_text_batches
from holdfast.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, ids_to_bytes
from holdfast.operators.ordering import compute_running_totals
from holdfast.runtime import materialize
from holdfast.sources.files import HadoopDirectory

_TOKENS_PER_BATCH = 1 << 20

_FILE_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(("min_doc_id", "max_doc_id", "n_docs", "n_tokens"), pa.int64()),
    }
)
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    docs_per_file: int = 100_000,
    level: int = 1,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the documents to a new store in ascending `doc_id` order.

    `folder` is a path or URI accessible to both Spark and Arrow. Null text is treated as empty, and null ids sort last.
    Rows with duplicate ids are all written, ordered by text hash. Empty input produces an empty store, and extra
    columns are ignored.
    """
    spark = docs.sparkSession
    encoder_bc = broadcast_object(spark, encoder)
    root_uri = HadoopDirectory(spark, folder).arrow_uri()
    bytes_per_id = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in slice_text_batches(batches):
            terminated = pc.binary_join_element_wise(
                encoder_bc.value.encode(batch["text"]), ids_to_bytes(end_id), b""
            )
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), terminated.to_pylist(), strict=True
            ):
                yield doc_id, np.frombuffer(ids, TOKEN_ID_DTYPE)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            fs, path = FileSystem.from_uri(root_uri)
            fs.create_dir(f"{path}/tokens")
            documents = encode_documents(chain([first_batch], batches))
            for file_idx, first_doc in enumerate(documents):
                name = f"tokens/{first_batch['range_no'][0].as_py():08}-{file_idx:06}-{uuid.uuid4().hex}.zst"
                with fs.open_output_stream(
                    f"{path}/{name}", compression=None, buffer_size=1 << 20
                ) as file:
                    file_docs = chain([first_doc], islice(documents, docs_per_file - 1))
                    doc_ids, n_tokens = write_token_file(
                        file, file_docs, bytes_per_id, level
                    )
                min_id, max_id = (
                    pc.min_max(pa.array(doc_ids, pa.int64())).as_py().values()
                )
                yield pa.record_batch(
                    [[name], [min_id], [max_id], [len(doc_ids)], [n_tokens]],
                    _FILE_STATS_SCHEMA,
                )

    # Use the input partition id as a tiebreaker so that a range boundary can split a large group of identical rows.
    rows_df = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.spark_partition_id().alias("origin")
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    sorted_df = rows_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("range_no")
    )
    file_stats_df = materialize(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILE_STATS_SCHEMA))
    )
    manifest_df = compute_running_totals(
        file_stats_df, ["file"], {"end": F.col("n_tokens")}
    ).rows
    manifest_df.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{folder}/manifest")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return one row per stored document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    If `doc_ids` is given, files are pruned by id range and only the requested documents are decompressed. Ids missing
    from the store produce no row. A corrupt frame fails the read.
    """
    root_uri = HadoopDirectory(spark, folder).arrow_uri()
    doc_ids_bc = broadcast_object(
        spark, None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(root_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if doc_ids_bc.value is None or _any_id_in_range(
                doc_ids_bc.value, entry["min_doc_id"], entry["max_doc_id"]
            ):
                with fs.open_input_file(f"{path}/{entry['file']}") as file:
                    yield from _read_documents(
                        TokenFile(file), entry["start"], doc_ids_bc.value
                    )

    manifest_df = spark.read.schema(
        from_arrow_schema(_FILE_STATS_SCHEMA).add("start", "long")
    ).parquet(f"{folder}/manifest")
    return manifest_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_files, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _read_documents(
    file: TokenFile, file_offset: int, doc_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    offsets = file_offset + np.cumsum(file.n_tokens) - file.n_tokens
    frames = (
        np.arange(len(offsets))
        if doc_ids is None
        else np.flatnonzero(pc.is_in(file.doc_ids, pa.array(doc_ids)))
    )
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(file.n_tokens[frames]) // _TOKENS_PER_BATCH)
    )
    for batch in np.split(frames, batch_starts)[1:]:
        ids = [
            file.ids(frame_idx).astype(TOKEN_ID_DTYPE).tobytes()
            for frame_idx in batch.tolist()
        ]
        yield pa.record_batch(
            [file.doc_ids.take(batch), offsets[batch], file.n_tokens[batch], ids],
            _DOCUMENTS_SCHEMA,
        )


def _any_id_in_range(
    sorted_ids: np.ndarray, min_id: int | None, max_id: int | None
) -> bool:
    return min_id is not None and np.searchsorted(sorted_ids, min_id) < np.searchsorted(
        sorted_ids, max_id, "right"
    )
