"""Property-based geometry tests. Each example is a batch of geometries, to limit the number of Spark jobs."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placelake.geometry.repair import audit_geometry, repair_geometry
from tests.exact_geometry import polygon_wkt
from tests.shapes import geometry_frame
from tests.support import collect_sorted_rows

rings = st.lists(
    st.integers(0, 48).map(lambda cell: divmod(cell, 7)), min_size=3, max_size=7
)
shapes = st.lists(st.lists(rings, min_size=1, max_size=2), min_size=1, max_size=2)
batches = st.lists(shapes, min_size=20, max_size=20)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@few_examples
@given(batches)
def test_audit_is_invariant_to_ring_orientation_and_start_vertex(spark, batch):
    reordered = [
        [[(ring[1:] + ring[:1])[::-1] for ring in polygon] for polygon in shape[::-1]]
        for shape in batch
    ]
    audited_df = audit_geometry(
        geometry_frame(spark, [polygon_wkt(*shape) for shape in batch + reordered])
    )
    results = [
        row[1:]
        for row in collect_sorted_rows(
            audited_df, "entity", "is_valid", "is_simple", "repaired_type", "area"
        )
    ]
    assert results[: len(batch)] == [
        pytest.approx(result) for result in results[len(batch) :]
    ]
