"""Small synthetic input tables of edge-case values.

Values are drawn from small pools to produce duplicate keys, dangling references and frequent ties.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from placelake import schemas

NAMES = [
    "flood-risk-zone",
    "oak",
    "Oak",
    "oak ",
    "007",
    "entity",
    "catalogue",
    "é/ü=%41 {x}*",
    "it's",
    "_tmp",
    "NULL",
    "",
]
TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    '""',
    'a|"b"\\',
    " x\r\ny\n",
    "\t#",
    "é",
    "é",
    "～",
    "🌳",
    "\0",
    "z" * 99,
]
DATES = [
    None,
    "",
    "2022",
    "2022-02-30",
    "01/02/2022",
    "2022-01-05",
    "2022-03-01T01:02:03Z",
    "2024-02-29",
    " 2023-01-01",
]
VALID_IDS = [
    "1",
    "2",
    " 3 ",
    "+4",
    "005",
    "6",
    "7",
    "8",
    "9",
    "10",
    "11",
    "-1",
    "9223372036854775807",
    "01",
]
INVALID_IDS = ["", " ", "1.0", "1e3", "\t1", "1\n", "٣", "9223372036854775808", "n/a"]
PARSEABLE_WKT = [
    None,
    "",
    "point(1 2)",
    " Polygon ( ( 0 0 , 4 0,4 4,0 4, 0.0 -0 ) ) ",
    "POLYGON((0 0,4 4,4 0,0 4,0 0))",
    "POLYGON((0 0,4 0,4 4,2 4,2 6,2 4,0 4,0 0))",
    "POLYGON((0 0,4 0,2 0,0 0))",
    "MULTIPOLYGON EMPTY",
    "MULTIPOINT((1 2),(3 4),EMPTY)",
    "LINESTRING(0 0,1e1 .5)",
]
MALFORMED_WKT = [
    " ",
    "POLYGON((0 0,4 0,4 4,0 4))",
    "POINT(1 2 3)",
    "POINT(1e999 0)",
    "see map",
]
KEYS = [None, "", "a", "A", "a ", "b", "c", "d", "e"]
VALUES = [
    None,
    "",
    0,
    0.0,
    False,
    [],
    {},
    "0",
    "false",
    "[]",
    " ",
    '"',
    True,
    -3,
    2.5,
    [0],
    {"a": "é"},
    "1",
    " 2 ",
    7,
]


def _generate_snapshots(rng: random.Random) -> tuple[list[dict], list[dict]]:
    entities, retired = [], []
    for snapshot in NAMES:
        rows = {
            entity_id: {name: rng.choice(TEXTS) for name in schemas.ENTITY_ATTRIBUTES}
            for entity_id in range(-1, 11)
        }
        for edition in rng.sample([-1, 1, 2, 3, 10], rng.randint(1, 4)):
            for entity_id in rng.sample(sorted(rows), rng.choice([0, 6, 10, 10])):
                if rng.random() < 0.3:
                    rows[entity_id][rng.choice(["name", "json", "quality"])] = (
                        rng.choice(TEXTS)
                    )
                overrides = {
                    "dataset": (
                        snapshot
                        if rng.random() < 0.8
                        else rng.choice([None, "x" * 300, *NAMES])
                    ),
                    "organisation_entity": (
                        rng.choice(INVALID_IDS)
                        if rng.random() < 0.02
                        else [*VALID_IDS, None][entity_id]
                    ),
                    "geometry": (
                        rng.choice(MALFORMED_WKT)
                        if rng.random() < 0.02
                        else PARSEABLE_WKT[entity_id % 10]
                    ),
                    "point": [
                        f"POINT({entity_id} 2)",
                        "POINT EMPTY",
                        "POINT(1 1)",
                        "1, 2",
                    ][entity_id % 4],
                    "prefix": KEYS[entity_id % 4],
                    "reference": KEYS[entity_id % 7],
                }
                entities.append(
                    {
                        **rows[entity_id],
                        **overrides,
                        "snapshot": snapshot,
                        "edition": edition,
                        "entity": entity_id,
                    }
                )
            for old_id in rng.sample(VALID_IDS, rng.randint(0, 3)) + rng.sample(
                INVALID_IDS, rng.random() < 0.2
            ):
                row = {name: rng.choice(TEXTS) for name in schemas.RETIRED_COLUMNS}
                row |= {
                    "entity": rng.choice([None, "", "x", *VALID_IDS, "99"]),
                    "old_entity": old_id,
                }
                row |= {"status": rng.choice(["301", "301", "410", "301 ", None])}
                retired.append({**row, "snapshot": snapshot, "edition": edition})
    return entities, retired


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(
        hours=12 * rng.randint(-3, 2), seconds=-rng.randint(0, 1)
    )


def _generate_events(rng: random.Random) -> list[dict]:
    arn_prefixes = ["arn:aws:s3:::b-1/"] * 6 + [
        "arn:aws:s3:::/a.b/",
        "arn:aws:s3:::b/x\n/",
        "arn:aws:s3:::a.b/",
        "s3://b/",
    ]
    extract_states = ["complete"] * 8 + [
        "header_only",
        "zero_bytes",
        "zero_bytes",
        "Complete",
        None,
    ]
    events = [
        {
            "event_id": event_id,
            "event_time": _random_timestamp(rng),
            "object_arn": rng.choice(arn_prefixes)
            + rng.choice(NAMES)
            + rng.choice([".db", ".db", "", ".a.b", ".\n"]),
            "edition": rng.choice([None, -1, 1, 2, 3, 10]),
            "entity_extract": rng.choice(extract_states),
            "old_entity_extract": rng.choice(extract_states),
        }
        for event_id in range(200)
    ]
    events[0]["object_arn"] = None
    return rng.sample(events + rng.choices(events, k=40), 240)


def _generate_pages(rng: random.Random) -> list[dict]:
    urls = [f"u{i}" + ("?_next=1" if i > 11 else "") for i in range(50)]
    pages = []
    for url in urls:
        records = [
            {
                name: rng.choice(VALUES)
                for name in rng.sample([*schemas.FACT_VALUES, "other"], 6)
            }
            | rng.choice(
                [{"fact": f"f{rng.randint(0, 30)}"}] * 5
                + [{"fact": rng.choice(VALUES)}, {}]
            )
            for _ in range(rng.randint(0, 5))
        ]
        payload = {
            "rows": rng.choice([records] * 6 + [[None, 3, *records], None, "x"]),
            "next_url": rng.choice([*urls, None, "", 5, "lost"]),
            "filtered_table_rows_count": rng.choice([3, 8, -1, "3", 2.5, None]),
        }
        body = json.dumps(payload)
        body = rng.choice([body] * 40 + [None, "", "[]", "{}", body[:-1], body + "x"])
        pages.append(
            {
                "url": url,
                "dataset": rng.choice(NAMES),
                "fetched_at": _random_timestamp(rng),
                "body": body,
            }
        )
    return pages + rng.choices(pages, k=10)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    ids = [None, *VALID_IDS, *INVALID_IDS]

    def random_row(table: str, **overrides) -> dict:
        return {
            name: choice(DATES if name.endswith("_date") else TEXTS)
            for name in schemas.INPUTS[table].names
        } | overrides

    def random_key_list() -> list | None:
        return choice(
            [
                None,
                [],
                [None],
                *(rng.choices(KEYS, k=size) for size in (1, 2, 2, 3, 4, 4)),
            ]
        )

    def random_key_columns(*names: str) -> dict:
        return {name: choice(KEYS) for name in names}

    sources = ["", *map(str, range(20))]
    entities, retired = _generate_snapshots(rng)
    return {
        "snapshot_entity": entities,
        "snapshot_old_entity": retired,
        "arrival_event": _generate_events(rng),
        "fact_page": _generate_pages(rng),
        "spec_dataset": [
            {"dataset": name, "collection": choice([*KEYS, " "])}
            for name in NAMES
            if name != "Oak"
        ],
        "cat_dataset": [
            random_row(
                "cat_dataset",
                dataset=name,
                themes=random_key_list(),
                entity_minimum=choice(ids),
                entity_maximum=choice(ids),
            )
            | random_key_columns("collection", "typology", "licence")
            for name in [*NAMES[:4], *NAMES[5:], "extra"]
        ],
        "cat_register": [
            random_row(
                "cat_register",
                register_name=register,
                code=code,
                entity=choice(ids[:4] + [""]),
            )
            for register in [*schemas.REGISTER_COLUMNS, "Licence"]
            for code in KEYS[1:7]
        ],
        "cat_source": [
            {"source": name} | random_key_columns("endpoint", "organisation")
            for name in sources
        ],
        "cat_source_dataset": [
            {
                "source": choice([None, "unknown", *sources]),
                "dataset": choice([None, *NAMES]),
            }
            for _ in range(70)
        ],
        "cat_resource": [
            random_row("cat_resource", resource=name, endpoints=random_key_list())
            for name in [*KEYS[1:6], "f", "g"]
        ],
        "cat_log": [
            {"endpoint": choice([*KEYS[:-1], "unknown"]), "entry_date": choice(DATES)}
            for _ in range(40)
        ],
        "cat_lookup": [
            random_row("cat_lookup", row_id=3 * i, entity=choice([None, *range(25)]))
            | random_key_columns("reference", "endpoint", "organisation", "resource")
            | {"prefix": choice(KEYS[:4])}
            for i in range(60)
        ],
        "fact_page_later": _generate_pages(rng),
    }
