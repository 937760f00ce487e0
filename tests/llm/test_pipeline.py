from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from placelake.runtime import materialize
from tests.llm.corpus import document_table, documents, generate_text
from tests.support import collect_sorted_rows


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(99, 120)
    texts = {n: generate_text(n, 100) for n in range(20)} | {
        20: generate_text(20, 30_000),
        21: f"{generate_text(20, 30_000)} again",
    }
    texts |= {
        22: f"{generate_text(22, 200)}A{passage}",
        23: f"{passage}B{generate_text(23, 200)}",
        24: passage,
    }
    texts |= {30: None, 31: "", 32: generate_text(32, 100).replace(" ", " | ")}
    rows = [
        {"doc_id": doc_id, "text": text, "source": "src17" if doc_id < 10 else None}
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[0],
        {"doc_id": None, "text": generate_text(40, 100), "lang": None, "n_chars": None},
    ]
    docs, stage_outputs = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        with_column_collisions = docs.withColumns(
            {
                column: F.lit(0)
                for column in ("domain", "epoch", "kept", "key", "token_ids")
            }
        )
        docs = stage_outputs[name] = materialize(
            stage(spark, with_column_collisions, "unused"), name
        )
    filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = (
        stage_outputs.values()
    )
    assert all(
        df.dtypes == documents(spark, []).dtypes
        for df in (filtered_df, deduplicated_df, trimmed_df, mixed_df)
    )
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        0,
        *range(25),
    ]
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        *range(21),
        22,
        23,
        24,
    ]
    expected_texts = {n: texts[n] for n in range(21)} | {
        22: f"{generate_text(22, 200)}A",
        23: f"B{generate_text(23, 200)}",
    }
    assert collect_sorted_rows(trimmed_df, "doc_id", "text", "n_chars") == [
        (None, generate_text(40, 100), None)
    ] + [(n, t, len(t)) for n, t in expected_texts.items()]
    assert set(collect_sorted_rows(mixed_df)) <= set(collect_sorted_rows(trimmed_df))
    assert collect_sorted_rows(mixed_df.filter("source = 'src17'"), "doc_id") == [
        (n,) for n in range(10) for _ in range(2)
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256") == [
        (n, sha256(t.encode()).hexdigest())
        for n, t in collect_sorted_rows(mixed_df, "doc_id", "text")
    ]


def test_downstream_stages_handle_unfiltered_input(spark):
    duplicate_row = {"doc_id": 2, "text": generate_text(1, 100)}
    docs = documents(spark, [None, "", duplicate_row, duplicate_row])
    assert collect_sorted_rows(
        corpus_pipeline.drop_near_duplicates(spark, docs, "unused"), "doc_id"
    ) == [(0,), (2,)]
    assert collect_sorted_rows(
        corpus_pipeline.cut_repeated_passages(spark, docs, "unused"), "doc_id", "text"
    ) == [(0, None), (1, "")]
    assert collect_sorted_rows(
        corpus_pipeline.mix_to_target_weights(spark, docs, "unused")
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(
        corpus_pipeline.encode_tokens(spark, docs, "unused"), "doc_id", "token_ids"
    )[:2] == [(0, []), (1, [])]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_removes_repeated_passage_over_fifty_short_words(spark):
    passage = generate_text(1, 51, syllables=(1, 2))
    too_short = generate_text(2, 50, syllables=(1, 2))
    assert len(passage.encode()) < 400
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {too_short} five",
        f"six {too_short} seven",
    ]
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), "unused"
    )
    assert collect_sorted_rows(trimmed_df, "doc_id", "text") == list(
        enumerate(["one  two", "three ", *texts[2:]])
    )
