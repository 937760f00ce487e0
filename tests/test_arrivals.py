from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
from placelake.plans.arrivals import run_arrivals
from placelake.plans.stores import Store
from placelake.sources.parquet import stream_table
from placelake.streaming.arrivals import failure_table, stream_arrivals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    arrow_input,
    entity,
    inject_task_failure,
    retired,
    collect_sorted_rows,
    specified,
    write_inputs,
)


def put(day: int, source: str, edition: int | None = None) -> dict:
    """Build an S3 arrival event, using ``day`` as both the day of the month and the event ID."""
    event = {
        "event_id": day,
        "event_time": datetime(2024, 1, day, tzinfo=UTC),
        "edition": edition,
    }
    return event | {
        "object_arn": f"arn:aws:s3:::b/{source}.db",
        "entity_extract": "complete",
        "old_entity_extract": "complete",
    }


def test_stream_records_catalogue_failure_and_continues(spark, target, tmp_path):
    input_dir = tmp_path / "inputs"
    events_dir = tmp_path / "arrival_event.parquet"
    for folder in (input_dir, events_dir):
        folder.mkdir()
    tables = generate_edge_case_tables(seed=1) | {
        "snapshot_entity": [entity("oak", 1, 1), entity("elm", 1, 2)]
    }
    store = Store.from_folder(
        spark,
        write_inputs(input_dir, **tables | {"spec_dataset": specified("oak", "elm")}),
    )
    failing_store = replace(
        store,
        catalogue=replace(
            store.catalogue,
            log=inject_task_failure(store.catalogue.log, "endpoint", "a"),
        ),
    )
    target.entity.overwrite(spark.createDataFrame([("withdrawn",)], "dataset string"))
    for batch_id, batch in enumerate(
        [[put(1, "catalogue"), put(2, "oak", 1)], [put(3, "elm", 1)]]
    ):
        pq.write_table(
            arrow_input("arrival_event", batch), events_dir / f"{batch_id}.parquet"
        )
    events_df = stream_table(
        spark, str(tmp_path), "arrival_event", maxFilesPerTrigger="1"
    )
    stream_arrivals(
        events_df, lambda: failing_store, target, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_rows(failure_table(target).read(), "event_id", "outcome") == [
        (1, "failed")
    ]
    assert collect_sorted_rows(target.entity.read(), "dataset") == [
        ("elm",),
        ("oak",),
        ("withdrawn",),
    ]
