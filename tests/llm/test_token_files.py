import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from placelake.llm import queries
from placelake.llm.token_files import (
    TokenShard,
    read_token_documents,
    write_token_files,
)
from placelake.runtime import session_settings
from tests.llm.corpus import (
    generate_edge_case_text,
    documents,
    generate_text,
    sample_rows,
)
from tests.llm.test_token_counts import PATH, library_ids
from tests.support import collect_sorted_rows


def expected_token_layout(
    docs: list[tuple[int | None, str | None]], end_id: int
) -> list[tuple]:
    rows, offset = [], 0
    for doc_id, text in docs:
        token_ids = [*library_ids(text), end_id]
        rows.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return rows


@pytest.mark.parametrize(
    "length, batch, end_id", [(16, 3, 2), (1, 500, 70_000), (2048, 256, 2)]
)
def test_round_trip_and_random_access(spark, tmp_path, length, batch, end_id):
    texts = [
        None,
        "",
        "#",
        generate_text(1, 4000),
        *(generate_edge_case_text(seed, seed) for seed in range(60)),
    ]
    docs = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in reversed(docs)]
    ).withColumn("start", F.lit("clash"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = sorted(
            write_token_files(
                docs_df, str(tmp_path), PATH, end_id, length, batch
            ).collect()
        )
    # Simulate an orphaned shard left by a failed task attempt.
    shutil.copy(tmp_path / manifest[0].file, tmp_path / "shard-000000-lost.arrow")
    expected = expected_token_layout(docs, end_id)
    assert (
        len(manifest) > 1
        and collect_sorted_rows(read_token_documents(spark, str(tmp_path))) == expected
    )

    token_stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    for entry in manifest:
        shard = TokenShard(str(tmp_path / entry.file))
        expected_ids = token_stream[entry.start : entry.start + entry.n_tokens]
        assert len(shard) == entry.n_sequences
        for index in reversed(range(len(shard))):
            token_ids, mask = shard[index]
            assert len(token_ids) == len(mask) == length
            assert np.array_equal(
                token_ids[mask.to_numpy(zero_copy_only=False)],
                expected_ids[index * length : (index + 1) * length],
            )


def test_shard_supports_zero_copy_and_ipc_stream_reads(spark, tmp_path):
    (entry,) = write_token_files(
        documents(spark, [generate_text(1, 9000)]), str(tmp_path), PATH, 2, 512, 4
    ).collect()
    baseline_bytes = pa.default_memory_pool().total_bytes_allocated()
    token_ids, _ = TokenShard(str(tmp_path / entry.file))[-2]
    assert (
        not token_ids.flags.owndata
        and pa.default_memory_pool().total_bytes_allocated() - baseline_bytes
        < token_ids.nbytes
    )
    table = pa.ipc.open_stream((tmp_path / entry.file).read_bytes()[8:]).read_all()
    assert table.schema.types[:2] == [
        pa.list_(pa.uint16(), 512),
        pa.list_(pa.bool_(), 512),
    ]
    assert table["input_ids"][-2].as_py() == token_ids.tolist()


def test_skewed_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    doc_id = F.when(F.col("id") % 4 == 0, F.col("id"))
    docs_df = spark.range(0, 4000, numPartitions=16).select(
        doc_id.alias("doc_id"), F.lit("the same").alias("text")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(docs_df, str(tmp_path), PATH, 2).collect()
    assert max(shard.n_documents for shard in manifest) < 1000
    assert collect_sorted_rows(
        read_token_documents(spark, str(tmp_path))
    ) == expected_token_layout(collect_sorted_rows(docs_df), 2)


def test_write_accepts_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert write_token_files(documents(spark, []), str(tmp_path), PATH, 2).count() == 0
    assert read_token_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["late"]), str(tmp_path), PATH, 2)
    assert not list(tmp_path.glob("*.arrow"))


def test_sample_token_files_match_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in sample_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(queries.packed_token_files(spark, sample_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected_token_layout(docs, 2)
    ]
