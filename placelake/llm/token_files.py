"""Pack a corpus into fixed-length token sequences in Arrow files, and read them back.

A shard is an Arrow IPC file: the record-batch stream, followed by a footer that indexes each batch. Every batch but
the last has the same number of sequences, which gives loaders zero-copy random access to a memory-mapped file.

    input_ids       fixed_size_list<uint16 or uint32>
    attention_mask  fixed_size_list<bool>, false for the padding in a shard's last sequence
    documents       list<struct<doc_id, offset, n_tokens>>, the documents that start in the sequence

Texts are range-partitioned by ``doc_id`` in a single shuffle, and each task encodes and writes its partition. A
manifest lists the shards and their starting token offsets. Every task attempt writes to a unique file name and Spark
commits the manifest, so orphan files from failed or retried tasks are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelake.llm.batches import (
    binary_array,
    list_array,
    list_offsets,
    lengths_to_offsets,
    share,
)
from placelake.llm.encoders import LibraryEncoder
from placelake.llm.frames import shuffle_cleanup, valid_text
from placelake.sources.files import escape_glob, open_filesystem
from placelake.runtime import limit_batch_bytes

_MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long, n_sequences long, start long"
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "offset": pa.int64(), "n_tokens": pa.int64()}
)


class _Packer:
    """Buffers tokenized documents and emits batches of fixed-length sequences."""

    def __init__(self, id_type: type, length: int, batch_sequences: int, end_id: int):
        self.length = length
        self.batch_tokens = length * batch_sequences
        self.end_id = end_id
        self.ids = np.empty(0, id_type)
        self.documents = pa.array([], _DOCUMENT_TYPE)
        self.n_documents = self.n_tokens = self.n_packed = 0

    def _add(self, doc_ids: pa.Array, ids: pa.ListArray) -> None:
        ends = list_offsets(ids)[1:]
        bounds = self.n_tokens + np.append(0, ends + np.arange(1, len(ids) + 1))
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, bounds[:-1], np.diff(bounds)], type=_DOCUMENT_TYPE
        )
        with_end_ids = np.insert(
            ids.flatten().to_numpy().astype(self.ids.dtype), ends, self.end_id
        )
        self.ids = np.concatenate([self.ids, with_end_ids])
        self.documents = pa.concat_arrays([self.documents, new_docs])
        self.n_documents, self.n_tokens = self.n_documents + len(ids), int(bounds[-1])

    def _take_batch(self) -> pa.RecordBatch:
        ids, self.ids = np.split(self.ids, [self.batch_tokens])
        padded = np.pad(ids, (0, -len(ids) % self.length), constant_values=self.end_id)
        doc_id, position, n_tokens = self.documents.flatten()
        bounds = np.searchsorted(
            position, self.n_packed + np.arange(0, len(padded) + 1, self.length)
        )
        docs = pa.StructArray.from_arrays(
            [doc_id, position.to_numpy() % self.length, n_tokens], type=_DOCUMENT_TYPE
        )
        self.documents, self.n_packed = self.documents[
            bounds[-1] :
        ], self.n_packed + len(padded)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, self.length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), self.length
                ),
                "documents": list_array(docs[: bounds[-1]], bounds),
            }
        )

    def pack(
        self, encoded: Iterable[tuple[pa.Array, pa.ListArray]]
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded:
            self._add(doc_ids, ids)
            while len(self.ids) >= self.batch_tokens:
                yield self._take_batch()
        if len(self.ids):
            yield self._take_batch()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> DataFrame:
    """Write the token ids of each ``text``, then ``end_id``, in ascending ``doc_id`` order, and return the manifest.

    ``folder`` must be accessible to all executors and must not already contain a manifest. Null or empty text produces
    only the end id, and long texts span multiple sequences. Null ids sort first. Rows with the same id are ordered by
    text hash, and duplicates are all written. Other columns are ignored. Empty input produces an empty manifest and
    no shards.
    """
    if min(sequence_length, batch_sequences) < 1 or end_id < 0:
        raise ValueError("sequences and batches must not be empty, nor end_id negative")
    spark, (filesystem, fs_path) = docs.sparkSession, open_filesystem(folder)
    if filesystem.get_file_info(f"{fs_path}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds token files")
    filesystem.create_dir(fs_path)
    shared_encoder = share(spark, LibraryEncoder(tokenizer_path))

    def write_shard(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.value
        shard = TaskContext.get().partitionId()
        id_type = np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
        packer = _Packer(id_type, sequence_length, batch_sequences, end_id)
        batches = packer.pack(
            (batch["doc_id"], encoder.encode(batch["text"])) for batch in texts
        )
        if (first := next(batches, None)) is None:
            return
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
        with filesystem.open_output_stream(
            f"{fs_path}/{name}"
        ) as sink, pa.ipc.new_file(sink, first.schema) as writer:
            for batch in chain([first], batches):
                writer.write_batch(batch)
        counts = {
            "n_documents": packer.n_documents,
            "n_tokens": packer.n_tokens,
            "n_sequences": packer.n_packed // sequence_length,
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": np.int32(shard), "file": name, **counts, "start": 0}]
        )

    limit_batch_bytes(spark)
    sort_keys = F.col("doc_id"), F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    # Duplicate rows can appear in any order, so salt with the input partition id to spread them across partitions.
    partitioned = rows.withColumn("reader", F.spark_partition_id()).repartitionByRange(
        *sort_keys, "reader"
    )
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )
    # This is the only unpartitioned window, and it processes just one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with shuffle_cleanup(spark):
        shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its ``file``, counts and global token offset ``start`` (excluding padding)."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{escape_glob(folder)}/manifest"
    )


class TokenShard:
    """Reader for one shard's sequences. Local files are memory-mapped; remote files are read per batch on demand."""

    def __init__(self, path: str):
        filesystem, fs_path = open_filesystem(path)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._reader = pa.ipc.open_file(
            pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
        )
        last_index = self._reader.num_record_batches - 1
        self._batch_sequences = len(self._reader.get_batch(0))
        self._sequences = range(
            last_index * self._batch_sequences + len(self._reader.get_batch(last_index))
        )

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return zero-copy views of a sequence's token ids and attention mask."""
        batch_index, row = divmod(self._sequences[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(zero_copy_only=True),
            batch["attention_mask"][row].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Reassemble the documents and yield them in batches with the :func:`read_token_documents` schema."""
        pending_docs = pa.array([], _DOCUMENT_TYPE)
        id_buffers = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            id_buffers.append(
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            bounds = lengths_to_offsets(pending_docs.field("n_tokens").to_numpy())
            bounds = bounds[bounds <= sum(map(len, id_buffers))]
            if n_complete := len(bounds) - 1:
                ids, *id_buffers = np.split(
                    np.concatenate(id_buffers, dtype="<u4"), bounds[-1:]
                )
                columns = [
                    pending_docs.field("doc_id")[:n_complete],
                    start + bounds[:-1],
                    np.diff(bounds),
                ]
                yield pa.record_batch(
                    [*columns, binary_array(ids, 4 * bounds)],
                    ["doc_id", "start", "n_tokens", "id_bytes"],
                )
                pending_docs = pending_docs[n_complete:]
                start = start + len(ids)


def read_token_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` (including the end id) and
    ``id_bytes``, the token ids as little-endian unsigned 32-bit integers."""

    def read_shards(manifest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
            yield from TokenShard(f"{folder}/{shard['file']}").documents(shard["start"])

    shards = read_manifest(spark, folder)
    partitioned = shards.repartitionByRange(max(shards.count(), 1), "shard")
    return partitioned.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, id_bytes binary"
    )
