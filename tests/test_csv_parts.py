import csv
import random
from pathlib import Path

import pytest

from placelake.plans.snapshot_files import ReadyExtracts, load_ready_extracts
from placelake.sources.pipe_csv import (
    inspect_extract_file,
    read_extract_files,
    split_large_files,
)
from tests.support import input_frame, collect_sorted_rows, specified


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splits_large_file_only_at_record_boundaries(spark, tmp_path, line_end):
    rng = random.Random(1)
    path = tmp_path / "extract.csv"
    expected = []
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(
            file, delimiter="|", lineterminator=line_end, quoting=csv.QUOTE_ALL
        )
        writer.writerow("ab")
        for row_id in range(300):
            text = (
                "1|looks like a row\n" * 90
                if row_id == 100
                else "".join(rng.choices('""|\n\n aé', k=8))
            )
            writer.writerow([text, row_id])
            file.write(f'5" pipe|{row_id}{line_end}')
            expected += [(text, str(row_id)), ('5" pipe', str(row_id))]
        file.write("last|no line end")
    parts = split_large_files(spark, [inspect_extract_file(str(path))], part_bytes=700)
    assert (
        len(parts) > 10 and max(Path(part.path).stat().st_size for part in parts) < 2500
    )
    assert collect_sorted_rows(read_extract_files(spark, parts, "ab")) == sorted(
        [*expected, ("last", "no line end")]
    )
    assert split_large_files(spark, [inspect_extract_file(str(path))]) == [
        inspect_extract_file(str(path))
    ]


def test_malformed_part_fails_only_affected_dataset(spark, target, tmp_path):
    for dataset in ("oak", "elm"):
        rows = [f'{entity_id}|{dataset}|"two\nlines"\n' for entity_id in range(60)]
        # Inject a synthetic malformed row.
        rows[30] = '30|elm|"never "closed\n' if dataset == "elm" else rows[30]
        (tmp_path / dataset).mkdir()
        (tmp_path / dataset / "exported_entity.csv").write_text(
            "entity|dataset|name\n" + "".join(rows)
        )
        (tmp_path / dataset / "exported_old_entity.csv").write_text("old_entity\n")
    extracts = [
        ReadyExtracts(dataset, str(tmp_path / dataset), 60, 0)
        for dataset in ("oak", "elm")
    ]
    specification_df = input_frame(spark, "spec_dataset", specified("oak", "elm"))
    report_df = load_ready_extracts(extracts, specification_df, target, part_bytes=250)
    assert collect_sorted_rows(report_df, "snapshot", "entity_action") == [
        ("elm", "fail"),
        ("oak", "replace"),
    ]
    assert collect_sorted_rows(target.entity.read(), "dataset", "entity", "name") == [
        ("oak", n, "two\nlines") for n in range(60)
    ]
