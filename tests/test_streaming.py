"""Each stream gets its input in three files, with a restart between files and one micro-batch replayed."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from placelake.plans.stores import Store
from placelake.queries import expand_sql, expected_sql
from placelake.sources.parquet import read_catalogue, read_table, stream_table
from placelake.streaming import arrivals, collection, facts
from tests.support import (
    arrow_input,
    assert_matches_sql,
    entity,
    collect_sorted_rows,
    specified,
    write_inputs,
)


@pytest.fixture
def run_with_restarts(spark, awkward_dir, tmp_path, monkeypatch):
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids_to_fail = {1}

    def fail_once_before_commit(writer, process_batch):
        def process_batch_with_failure(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise InterruptedError("planned stop")

        return original_foreach_batch(writer, process_batch_with_failure)

    def run(
        table: str, start_query: Callable[[DataFrame, str], StreamingQuery]
    ) -> None:
        rows = pq.read_table(Path(awkward_dir, f"{table}.parquet"))
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir()

        def write_and_process(*parts: int) -> None:
            for part in parts:
                pq.write_table(rows[part::3], source_dir / f"{part}.parquet")
            stream_df = stream_table(
                spark, str(tmp_path), table, maxFilesPerTrigger="1"
            )
            start_query(stream_df, str(tmp_path / "checkpoint")).awaitTermination()

        write_and_process(0)
        with pytest.raises(Exception, match="planned stop"):
            write_and_process(1)
        write_and_process(2)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", fail_once_before_commit)
    return run


def test_arrivals(spark, target, awkward_dir, run_with_restarts):
    store_factory = partial(Store.from_folder, spark, awkward_dir)
    run_with_restarts(
        "arrival_event",
        lambda events, checkpoint: arrivals.stream_arrivals(
            events, store_factory, target, checkpoint
        ),
    )
    for name in ("entity", "old_entity"):
        actual_df = (
            target.dataset_table(name)
            .read()
            .select(
                F.lit(name).alias("table_name"),
                "dataset",
                F.col(name).alias("id"),
                "edition",
            )
        )
        assert_matches_sql(
            actual_df,
            awkward_dir,
            expand_sql("FROM {{stream_arrivals}} WHERE table_name = ") + repr(name),
        )
    failures_sql = expand_sql(
        "SELECT event_id, outcome FROM {{run_arrivals}} WHERE outcome IN ('rejected', 'failed')"
    )
    assert_matches_sql(
        arrivals.failure_table(target).read().select("event_id", "outcome"),
        awkward_dir,
        failures_sql,
    )
    assert_matches_sql(
        target.swapped_table("dataset").read(),
        awkward_dir,
        expected_sql("dataset_catalogue"),
    )


def test_running_stream_loads_new_edition(spark, target, tmp_path):
    input_dir = tmp_path / "inputs"
    events_dir = tmp_path / "arrival_event.parquet"
    for directory in (input_dir, events_dir):
        directory.mkdir()
    events = stream_table(spark, str(tmp_path), "arrival_event")
    store_factory = partial(Store.from_folder, spark, str(input_dir))
    query = arrivals.stream_arrivals(
        events,
        store_factory,
        target,
        str(tmp_path / "checkpoint"),
        every="200 milliseconds",
    )
    try:
        for edition in (1, 2):
            write_inputs(
                input_dir,
                snapshot_entity=[entity("oak", edition, 7)],
                spec_dataset=specified("oak"),
            )
            event = {
                "event_id": edition,
                "event_time": datetime(2024, 1, edition, tzinfo=UTC),
                "edition": edition,
            }
            event |= {
                "object_arn": "arn:aws:s3:::b/oak.db",
                "entity_extract": "complete",
                "old_entity_extract": "complete",
            }
            pq.write_table(
                arrow_input("arrival_event", [event]), events_dir / "_unfinished"
            )
            (events_dir / "_unfinished").rename(events_dir / f"{edition}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(target.entity.read(), "entity", "edition") == [
                (7, edition)
            ]
    finally:
        query.stop()


def test_arrival_counts(spark, target, awkward_dir, run_with_restarts):
    specification = read_table(spark, awkward_dir, "spec_dataset")
    run_with_restarts(
        "arrival_event",
        lambda events, checkpoint: arrivals.stream_arrival_counts(
            events, specification, target, checkpoint
        ),
    )
    assert_matches_sql(
        arrivals.arrival_counts(target),
        awkward_dir,
        expected_sql("stream_arrival_counts"),
    )


def test_duplicate_events_are_reduced_before_stateful_deduplication(
    spark, target, tmp_path
):
    event = {"event_id": 1, "event_time": datetime(2024, 1, 1, tzinfo=UTC)}
    input_dir = write_inputs(tmp_path, arrival_event=[event] * 50_000)
    events = stream_table(spark, input_dir, "arrival_event")
    specification = read_table(spark, input_dir, "spec_dataset")
    query = arrivals.stream_arrival_counts(
        events, specification, target, str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert collect_sorted_rows(
        arrivals.arrival_counts(target), "deliveries", "events"
    ) == [(50_000, 1)]
    (dedupe_operator,) = [
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_fact_upserts(target, awkward_dir, run_with_restarts):
    run_with_restarts(
        "fact_page",
        lambda pages, checkpoint: facts.stream_fact_upserts(pages, target, checkpoint),
    )
    assert_matches_sql(
        facts.fetched_fact_table(target).read(),
        awkward_dir,
        expected_sql("stream_fact_upserts"),
    )


def test_collection_attempts(spark, target, awkward_dir, run_with_restarts):
    catalogue = read_catalogue(spark, awkward_dir)
    run_with_restarts(
        "cat_log",
        lambda log, checkpoint: collection.stream_collection_attempts(
            log, catalogue, target, checkpoint
        ),
    )
    assert_matches_sql(
        collection.attempts_table(target).read(),
        awkward_dir,
        expected_sql("stream_collection_attempts"),
    )
