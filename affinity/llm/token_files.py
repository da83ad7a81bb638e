"""Store a tokenized corpus as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

Each file packs consecutive complete documents into sequences, and only its last sequence is padded. Every batch but
the last has the same number of sequences, which allows zero-copy random access by sequence index.

=================== ======================================= ===========================================
``input_ids``       ``fixed_size_list<uint16 or uint32>``   token ids
``attention_mask``  ``fixed_size_list<bool>``               false for padding tokens
``documents``       ``list<doc_id, start, n_tokens>``       documents that start in this sequence
=================== ======================================= ===========================================

Data files are stored in ``<path>/data``. The Parquet table ``<path>/manifest`` lists them in order and is the source
of truth: each task attempt uses unique file names, so a lost executor leaves at most an orphan file behind.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from affinity.llm import arrays
from affinity.llm.corpus import doc_id_sort_key
from affinity.llm.tokenizing import Encoder, to_token_id_column, token_id_column_type
from affinity.plans.filesystem import hadoop_path
from affinity.plans.ordering import with_running_totals
from affinity.plans.skew import task_count
from affinity.plans.stored import measure_table, store
from affinity.plans.workspace import tidy

_BATCH_TOKENS = 2**19
_TOKENS_PER_READER = 2**25
_READ_BATCH_BYTES = 4 * 2**20


@tidy
def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    path: str,
    sequence_length: int = 2048,
    file_tokens: int = 2**24,
) -> None:
    """Tokenize documents in ascending ``doc_id`` order and write files of up to roughly ``file_tokens`` tokens.

    ``path`` must not already contain a corpus and must be accessible to PyArrow on every executor. Null or empty text
    is encoded as just the end id. Null ids sort last, ties on ``doc_id`` are broken by a hash of the text, and
    duplicate rows are preserved. Empty input produces an empty manifest. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    filesystem, manifest_path = hadoop_path(
        docs.sparkSession.sparkContext, f"{path}/manifest"
    )
    if filesystem.exists(manifest_path):
        raise FileExistsError(f"{path} already holds token files")

    # The source partition id only breaks ties between exact duplicates, so a heavily duplicated row can span tasks.
    sort_keys = [doc_id_sort_key(), xxhash64("text"), "origin"]
    texts_df = docs.selectExpr(
        "bigint(doc_id)", "text", "spark_partition_id() AS origin"
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    write_fn = partial(
        _write_partition,
        encoder,
        _data_uri(docs.sparkSession, path),
        sequence_length,
        file_tokens,
    )
    schema = "task int, number int, file string, documents bigint, sequences bigint, tokens bigint"
    files = store(sorted_df.mapInArrow(write_fn, schema))
    totals_df = with_running_totals(
        files.df, ["task", "number"], end_token="tokens", end_sequence="sequences"
    )
    offset_exprs = [
        "end_sequence - sequences AS first_sequence",
        "end_token - tokens AS first_token",
    ]
    totals_df.selectExpr(
        "file", "documents", "sequences", "tokens", *offset_exprs
    ).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, documents, sequences, tokens, first_sequence, first_token)``. Token counts exclude padding."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read documents as ``(doc_id, start, ids)``, where ``start`` is the document's token offset in the corpus.

    ``ids`` is an array or, if ``raw``, a binary value of little-endian unsigned 32-bit integers.
    """
    files = measure_table(read_manifest(spark, path), tokens="coalesce(sum(tokens), 0)")
    num_tasks = task_count(
        spark, files.stats["tokens"], _BATCH_TOKENS, _TOKENS_PER_READER
    )
    read_fn = partial(_read_documents, _data_uri(spark, path), raw)
    return files.df.repartition(num_tasks).mapInArrow(
        read_fn, f"doc_id bigint, start bigint, ids {token_id_column_type(raw)}"
    )


class TokenFile:
    """Random-access reader for one file's sequences, given a URI or absolute path. Local files are memory-mapped."""

    def __init__(self, uri: str):
        filesystem, path = fs.FileSystem.from_uri(uri)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._sequences = int(self._reader.schema.metadata[b"sequences"])
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the file's document ids, its unpadded tokens, and the document bounds within those tokens."""
        table = self._reader.read_all()
        tokens, mask, documents = (
            column.combine_chunks().flatten() for column in table.columns
        )
        tokens = tokens.filter(mask).to_numpy()
        return (
            documents.field("doc_id"),
            tokens,
            np.append(documents.field("start"), len(tokens)),
        )


def _data_uri(spark: SparkSession, path: str) -> str:
    """Return the data directory's fully qualified URI, so PyArrow and Spark resolve the same location."""
    filesystem, data_path = hadoop_path(spark.sparkContext, f"{path}/data")
    return filesystem.makeQualified(data_path).toUri().toASCIIString()


def _write_partition(
    encoder: Encoder,
    folder: str,
    sequence_length: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for file_index, (doc_ids, tokens, lengths) in enumerate(
        _split_into_files(encoder, file_tokens, batches)
    ):
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.arrow"
        sequences = _pack_sequences(doc_ids, tokens, lengths, sequence_length)
        _write_file(
            f"{folder}/{name}", sequences, max(1, _BATCH_TOKENS // sequence_length)
        )
        counts = {
            "documents": [len(doc_ids)],
            "sequences": [len(sequences)],
            "tokens": [len(tokens)],
        }
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "number": np.int32([file_index]),
                "file": [name],
                **counts,
            }
        )


def _split_into_files(
    encoder: Encoder, file_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, concatenated tokens and per-document token counts for each output file."""
    pending = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, tokens, lengths = zip(*pending)
        pending.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(tokens),
            np.concatenate(lengths),
        )

    for batch in batches:
        for rows in arrays.slices(batch["text"], min(_READ_BATCH_BYTES, file_tokens)):
            tokens, bounds = encoder.encode(batch["text"][rows])
            # Copy the ids, since a slice would keep the whole batch of texts in memory.
            pending.append(
                (pa.concat_arrays([batch["doc_id"][rows]]), tokens, np.diff(bounds))
            )
            if sum(len(tokens) for _, tokens, _ in pending) >= file_tokens:
                yield flush()
    if pending:
        yield flush()


def _pack_sequences(
    doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    def to_padded_sequences(values: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            np.pad(values, (0, -len(values) % sequence_length)), sequence_length
        )

    starts = arrays.lengths_to_bounds(lengths)[:-1]
    list_bounds = np.searchsorted(
        starts, np.arange(0, len(tokens) + sequence_length, sequence_length)
    )
    return pa.record_batch(
        {
            "input_ids": to_padded_sequences(tokens),
            "attention_mask": to_padded_sequences(np.ones_like(tokens, bool)),
            "documents": arrays.to_lists(
                arrays.to_struct(doc_id=doc_ids, start=starts, n_tokens=lengths),
                list_bounds,
            ),
        }
    )


def _write_file(uri: str, sequences: pa.RecordBatch, batch_size: int) -> None:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    schema = sequences.schema.with_metadata(
        {"sequences": str(len(sequences)), "sequences_per_batch": str(batch_size)}
    )
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for start in range(0, len(sequences), batch_size):
            writer.write_batch(sequences.slice(start, batch_size))


def _read_documents(
    folder: str, raw: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        doc_ids, tokens, bounds = TokenFile(
            f"{folder}/{manifest_entry['file']}"
        ).documents()
        if (len(doc_ids), len(tokens)) != (
            manifest_entry["documents"],
            manifest_entry["tokens"],
        ):
            raise ValueError(
                f"{manifest_entry['file']} does not hold what the manifest lists"
            )
        batch_starts = np.flatnonzero(
            arrays.run_start_mask(bounds[:-1] // _BATCH_TOKENS)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            doc_bounds = bounds[start : end + 1]
            ids = to_token_id_column(
                tokens[doc_bounds[0] : doc_bounds[-1]], doc_bounds - doc_bounds[0], raw
            )
            doc_starts = manifest_entry["first_token"] + doc_bounds[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids[start:end], "start": doc_starts, "ids": ids}
            )
