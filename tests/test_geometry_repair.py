import random
import re

import pytest

from placelake.geometry.repair import (
    audit_geometry,
    ingest_geometry,
    parse_geometry,
    repair_geometry,
)
from placelake.queries import expand_sql
from placelake.queries import geometry as queries
from placelake.sources.parquet import read_table
from tests import exact_geometry as exact
from tests.shapes import (
    geometry_frame,
    grid_lines,
    grid_polygon,
    jts_reader,
    nearly_degenerate_polygon,
    drop_consecutive_duplicate_points,
)
from tests.support import (
    BOW_TIE,
    SQUARE,
    assert_matches_sql,
    entity,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

PARSEABLE_WKT = {
    "POINT(1 2)": ("POINT", 1),
    "\tpoint\n( +1.e2   -.5E-1 ) ": ("POINT", 1),
    "POINT EMPTY": ("POINT", 0),
    "LineString empty": ("LINESTRING", 0),
    "POLYGON EMPTY": ("POLYGON", 0),
    "MULTIPOINT EMPTY": ("MULTIPOINT", 0),
    "LINESTRING(-0.0 0.1,-0.0 0.1)": ("LINESTRING", 2),
    "POLYGON((0 0,1 0,1 1,0.0 -0e5),(5 5,5 5,5 5,5 5))": ("POLYGON", 8),
    "MULTIPOINT(1 2, 3 4)": ("MULTIPOINT", 2),
    "MULTIPOINT((1 2), EMPTY ,(3 4))": ("MULTIPOINT", 2),
    "MULTILINESTRING(EMPTY,(0 0,1 1),(2 2,3 3,4 5))": ("MULTILINESTRING", 5),
    "MULTIPOLYGON ( ( ( 0 0,1 0,1 1,0 0 ) ) , empty , ((2 2,3 2,3 3,2 2),(2 2,3 2,3 3,2 2)) ) ": (
        "MULTIPOLYGON",
        12,
    ),
    "POINT(0.1000000000000000055511151231257827021181583404541015625 1e308)": (
        "POINT",
        1,
    ),
}
MALFORMED_WKT = [
    " ",
    "POINT",
    "POINTEMPTY",
    "POINT()",
    "POINT(1)",
    "POINT(1 2 3)",
    "POINT Z (1 2 3)",
    "POINT(1,2)",
    "POINT(1-2)",
    "POINT(NaN 1)",
    "POINT(1d 2)",
    "POINT(1e309 0)",
    f"POINT({'9' * 400} 0)",
    "POINT(1 2) x",
    "SRID=4326;POINT(1 2)",
    "LINESTRING(0 0)",
    "LINESTRING(0 0,1 1,)",
    "MULTIPOINT(1 2, )",
    "MULTIPOINT((1 2)(3 4))",
    "POLYGON((0 0,1 0,1 1,0 01))",
    "MULTIPOLYGON(((0 0,1 0,1 1,0 0)),((2 2,3 2,3 3,0 0)))",
    "POLYGON((0 0,1 0,0 0))",
    "POLYGON((0 0,1 0,1 1,0 1))",
    "POLYGON((0 0,1 0,1 1,0 0),(0 0,1 0,1 1,0 1))",
    "POLYGON((0 0,1 0,1 1,0 0)",
    "MULTIPOLYGON((0 0,1 0,1 1,0 0))",
    "GEOMETRYCOLLECTION(POINT(1 2))",
]
# WKT -> expected (is_valid, is_simple, repaired_type, area after repair).
KNOWN_SHAPES = {
    SQUARE: (True, True, "POLYGON", 16),
    "POLYGON((0 0,8 0,8 8,0 8,0 0),(2 2,4 2,4 4,2 4,2 2))": (True, True, "POLYGON", 60),
    "POLYGON((0 0,4 0,4 0,4 4,0 4,0 0,0 0))": (True, True, "POLYGON", 16),
    "POLYGON((0 0,8 0,8 8,0 8,0 0),(4 0,6 2,2 2,4 0))": (True, True, "POLYGON", 60),
    "POLYGON((0 0,8 0,8 8,0 8,0 0),(4 0,6 4,4 8,2 4,4 0))": (
        False,
        True,
        "MULTIPOLYGON",
        48,
    ),
    BOW_TIE: (False, False, "MULTIPOLYGON", 8),
    "MULTIPOLYGON(((0 0,4 0,4 4,0 4,0 0)),((2 2,6 2,6 6,2 6,2 2)))": (
        False,
        True,
        "MULTIPOLYGON",
        24,
    ),
    "MULTIPOLYGON(((0 0,8 0,8 8,0 8,0 0)),((2 2,4 2,4 4,2 4,2 2)))": (
        False,
        True,
        "MULTIPOLYGON",
        60,
    ),
    "POLYGON((0 0,4 0,4 4,0 4,0 0),(6 6,8 6,8 8,6 8,6 6))": (
        False,
        True,
        "MULTIPOLYGON",
        20,
    ),
    "POLYGON((0 0,4 0,4 4,2 4,2 6,2 4,0 4,0 0))": (
        False,
        False,
        "GEOMETRYCOLLECTION",
        16,
    ),
    "MULTIPOLYGON(((0 0,2 0,2 2,0 2,0 0)),((2 0,4 0,4 2,2 2,2 0)))": (
        False,
        True,
        "GEOMETRYCOLLECTION",
        8,
    ),
    "POLYGON((0 0,4 0,2 2,6 2,4 0,8 0,8 8,0 8,0 0))": (False, False, "POLYGON", None),
    "POLYGON((0 0,4 0,2 0,0 0))": (False, False, "COLLAPSED", None),
    "POLYGON((1 1,1 1,1 1,1 1))": (False, True, "COLLAPSED", None),
    "MULTIPOLYGON(((0 0,4 0,4 4,0 0)),((9 9,9 9,9 9,9 9)))": (
        False,
        True,
        "MULTIPOLYGON",
        8,
    ),
    "LINESTRING(0 0,4 4,4 0,0 4)": (True, False, "LINESTRING", 0),
    "LINESTRING(1 1,1 1)": (False, True, "LINESTRING", None),
    "MULTIPOLYGON(EMPTY,((0 0,4 0,4 4,0 0)))": (True, True, "MULTIPOLYGON", 8),
    "MULTIPOLYGON EMPTY": (True, True, "MULTIPOLYGON", 0),
    "no map": (None, None, None, None),
    None: (None, None, None, None),
}


def collect_sorted_by_entity(df):
    return sorted(df.drop("shape", "region").collect(), key=lambda row: row.entity)


def test_wkt_to_wkb_conversion_matches_jts(spark):
    read_wkt = jts_reader(spark)
    wkb_writer = spark._jvm.org.locationtech.jts.io.WKBWriter(2, 2)
    for row in collect_sorted_by_entity(
        ingest_geometry(geometry_frame(spark, list(PARSEABLE_WKT)))
    ):
        assert (row.status, row.geometry_type, row.points) == (
            "readable",
            *PARSEABLE_WKT[row.geometry],
        )
        assert row.wkb == wkb_writer.write(read_wkt(row.geometry)), row.geometry


def test_ingest_distinguishes_missing_from_malformed_wkt(spark):
    ingested = collect_sorted_by_entity(
        ingest_geometry(geometry_frame(spark, [None, "", *MALFORMED_WKT]))
    )
    assert [row.status for row in ingested] == ["missing"] * 2 + ["unreadable"] * len(
        MALFORMED_WKT
    )
    assert {(row.geometry_type, row.points, row.wkb) for row in ingested} == {
        (None, None, None)
    }


def test_fuzzed_wkt_matches_sql_validation_and_preserves_coordinates(spark, tmp_path):
    # Synthetic data: parseable WKT with random characters deleted, inserted or replaced.
    rng, rows = random.Random(7), []
    for entity_id in range(20_000):
        wkt = rng.choice([*PARSEABLE_WKT, *filter(None, KNOWN_SHAPES)])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(wkt))
            wkt = (
                wkt[:pos]
                + rng.choice([*"   \t\n,()-+.0e", "", "EMPTY"])
                + wkt[pos + rng.randint(0, 1) :]
            )
        rows.append(entity("oak", 1, entity_id, geometry=wkt))
    data_dir = write_inputs(tmp_path, snapshot_entity=rows)
    parsed_df = parse_geometry(read_table(spark, data_dir, "snapshot_entity")).dropna(
        subset="geometry_type"
    )
    reference_sql = expand_sql(
        "SELECT geometry FROM {{readable_entities}} WHERE geometry_readable"
    )
    assert_matches_sql(parsed_df.select("geometry"), data_dir, reference_sql)
    for wkt, shape in parsed_df.select("geometry", "shape").collect():
        paths = [
            re.findall(r"[-+.\d][^\s,]*", fragment)
            for fragment in re.split("[()]", wkt)
        ]
        actual = [repr(value) for part in shape for path in part for value in path]
        assert actual == [repr(float(value)) for path in paths for value in path], wkt
        if "POLYGON" in wkt.upper():
            assert [len(ring) for part in shape for ring in part] == [
                len(path) for path in paths if path
            ], wkt


def test_very_long_wkt_is_parsed_without_truncation(spark):
    ring = ",".join(f"{i} {i * i % 97}.25" for i in range(200_000))
    wkts = [f"POLYGON(({ring},0 0.25))", f"POLYGON(({ring},0 0.26))"]
    ingested = collect_sorted_by_entity(ingest_geometry(geometry_frame(spark, wkts)))
    assert [(row.status, row.points) for row in ingested] == [
        ("readable", 200_001),
        ("unreadable", None),
    ]


def test_audit_and_repair_of_known_shapes(spark):
    geometry_df = geometry_frame(spark, list(KNOWN_SHAPES))
    for audited, repaired in zip(
        collect_sorted_by_entity(audit_geometry(geometry_df)),
        collect_sorted_by_entity(repair_geometry(geometry_df)),
        strict=True,
    ):
        actual = (
            audited.is_valid,
            audited.is_simple,
            audited.repaired_type,
            repaired.area,
        )
        assert actual == KNOWN_SHAPES[audited.geometry], audited.geometry
        assert (repaired.geometry == audited.geometry) == (repaired.repair is None)


def test_validity_and_simplicity_match_jts_for_degenerate_geometries(spark):
    rng = random.Random(1)
    read_wkt = jts_reader(spark)
    wkts = [
        generate()
        for _ in range(1500)
        for generate in (lambda: grid_polygon(rng), lambda: grid_lines(rng))
    ]
    wkts += [grid_polygon(rng, 0.000123, 51.1) for _ in range(1000)]
    for row in collect_sorted_by_entity(audit_geometry(geometry_frame(spark, wkts))):
        geom = read_wkt(drop_consecutive_duplicate_points(row.geometry))
        assert (row.is_valid, row.is_simple) == (
            geom.isValid(),
            geom.isSimple(),
        ), row.geometry


@pytest.mark.parametrize(("step", "origin"), [(1, 0), (0.000123, 51.1), (0.1, -0.3)])
def test_repair_returns_exact_even_odd_region_as_valid_multipolygon(
    spark, step, origin
):
    rng = random.Random(2)
    read_wkt = jts_reader(spark)
    wkts = [grid_polygon(rng, step, origin) for _ in range(400)]
    repaired = [
        row
        for row in collect_sorted_by_entity(
            repair_geometry(geometry_frame(spark, wkts))
        )
        if row.repair
    ]
    assert len(repaired) > 200
    for row in repaired:
        rings = exact.parse_rings(wkts[row.entity])
        repaired_geom = read_wkt(row.geometry)
        perimeter, has_collapsed_parts = exact.measure_boundary(rings)
        assert (
            repaired_geom.isValid()
            and repaired_geom.getGeometryType() == "MultiPolygon"
        ), wkts[row.entity]
        assert row.area == pytest.approx(exact.even_odd_area(rings), abs=1e-8 * step**2)
        assert row.area == pytest.approx(repaired_geom.getArea(), abs=1e-8 * step**2)
        assert (row.repair == "GEOMETRYCOLLECTION") == has_collapsed_parts
        if step == 1:
            assert repaired_geom.getLength() == pytest.approx(perimeter)
    second_pass_df = repair_geometry(
        geometry_frame(spark, [row.geometry for row in repaired])
    )
    assert collect_sorted_rows(
        second_pass_df.select("needs_repair", "repair").distinct()
    ) == [(False, None)]


def test_audit_reports_exact_area_and_only_zero_area_polygons_collapse(spark):
    rng = random.Random(6)
    for row in collect_sorted_by_entity(
        audit_geometry(geometry_frame(spark, [grid_polygon(rng) for _ in range(1000)]))
    ):
        area = exact.even_odd_area(exact.parse_rings(row.geometry))
        assert (row.area, row.repaired_type == "COLLAPSED") == (
            pytest.approx(area),
            area == 0,
        ), row.geometry


def test_repair_handles_nearly_parallel_edges(spark):
    rng = random.Random(4)
    read_wkt = jts_reader(spark)
    wkts = [nearly_degenerate_polygon(rng) for _ in range(1500)]
    repaired = collect_sorted_by_entity(
        repair_geometry(geometry_frame(spark, wkts)).filter("repair IS NOT NULL")
    )
    assert {row.is_snapped for row in repaired} == {True, False}
    for row in repaired:
        assert read_wkt(row.geometry).isValid(), wkts[row.entity]
        if row.entity < 300:
            assert row.area == pytest.approx(
                exact.even_odd_area(exact.parse_rings(wkts[row.entity])), abs=1e-10
            )


@pytest.mark.parametrize("scale", [2.0**-1000, 2.0**1000])
def test_audit_results_are_unchanged_at_extreme_scales(spark, scale):
    rng = random.Random(5)
    wkts = [grid_polygon(rng) for _ in range(100)]
    scaled_wkts = [
        re.sub(r"\d+", lambda match: repr(int(match[0]) * scale), wkt) for wkt in wkts
    ]
    original_df, scaled_df = (
        audit_geometry(geometry_frame(spark, batch)) for batch in (wkts, scaled_wkts)
    )
    columns = ["entity", "is_valid", "is_simple", "repaired_type"]
    assert collect_sorted_rows(scaled_df, *columns) == collect_sorted_rows(
        original_df, *columns
    )


@pytest.mark.parametrize("text", [None, "POLYGON EMPTY", "MULTIPOLYGON(EMPTY)"])
def test_batch_without_coordinates_preserves_row_count(spark, text):
    geometry_df = geometry_frame(spark, [text] * 3).coalesce(1)
    assert (
        len(repair_geometry(geometry_df).collect())
        == len(ingest_geometry(geometry_df).collect())
        == 3
    )


def test_repair_is_independent_of_partitioning(spark):
    rng = random.Random(3)
    geometry_df = geometry_frame(spark, [grid_polygon(rng) for _ in range(200)])
    assert collect_sorted_by_entity(
        repair_geometry(geometry_df.coalesce(1))
    ) == collect_sorted_by_entity(repair_geometry(geometry_df.repartition(13)))


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    rows = run_sql(
        sample_dir, "SELECT snapshot, edition, entity, geometry FROM snapshot_entity"
    ).to_pylist()
    return {
        (row["snapshot"], row["edition"], row["entity"]): row["geometry"]
        for row in rows
    }


def test_sample_ingest_and_audit_match_jts(spark, sample_dir, sample_texts):
    read_wkt = jts_reader(spark)
    wkb_writer = spark._jvm.org.locationtech.jts.io.WKBWriter(2, 2)
    ingested = {
        row[:3]: row for row in queries.ingest_geometry(spark, sample_dir).collect()
    }
    audited = {
        row[:3]: row for row in queries.audit_geometry(spark, sample_dir).collect()
    }
    assert ingested.keys() == sample_texts.keys()
    assert audited.keys() == {
        key for key, row in ingested.items() if row.status == "readable"
    }
    for key, row in audited.items():
        geom = read_wkt(sample_texts[key])
        assert (row.is_valid, row.is_simple) == (
            geom.isValid(),
            read_wkt(drop_consecutive_duplicate_points(sample_texts[key])).isSimple(),
        )
        assert (ingested[key].points, ingested[key].wkb_hex) == (
            geom.getNumPoints(),
            wkb_writer.write(geom).hex().upper(),
        )


@pytest.mark.parametrize(
    ("query", "kind"),
    [
        (queries.repair_multipolygons, "MULTIPOLYGON"),
        (queries.repair_collections, "GEOMETRYCOLLECTION"),
    ],
)
def test_sample_repairs_match_exact_arithmetic(
    spark, sample_dir, sample_texts, query, kind
):
    read_wkt = jts_reader(spark)
    repaired = query(spark, sample_dir).collect()
    invalid_rows = (
        queries.audit_geometry(spark, sample_dir)
        .filter(f"NOT is_valid AND repaired_type = '{kind}'")
        .collect()
    )
    assert repaired and sorted(row[:3] for row in repaired) == sorted(
        row[:3] for row in invalid_rows
    )
    for row in repaired:
        repaired_geom = read_wkt(row.geometry)
        rings = exact.parse_rings(sample_texts[row[:3]])
        assert (
            repaired_geom.isValid() and repaired_geom.getNumGeometries() == row.polygons
        )
        assert (row.area, row.perimeter) == pytest.approx(
            (repaired_geom.getArea(), repaired_geom.getLength()), rel=1e-9, abs=0
        )
        if sum(map(len, rings)) < 200:
            assert row.area == pytest.approx(
                exact.even_odd_area(rings), rel=1e-9, abs=0
            )
            assert (row.perimeter, kind == "GEOMETRYCOLLECTION") == pytest.approx(
                exact.measure_boundary(rings)
            )
