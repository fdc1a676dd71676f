"""Small tables sampled from pools of edge-case values, with frequent nulls, duplicates, ties and key conflicts.

All names, addresses and corrupted text here are synthetic test data.
"""

import csv
import io
import math
import random

from contactlake.schemas import CONTACTS, ENTITIES, MAPPING_TABLES, RAW_SCHEMAS
from tests.support import make_csv_line_records, make_change_record

_PLACE_IDS = [None, 99, -7, 1, 1, 1, 1, *range(2, 16)]
_EXTERNAL_IDS = [None, "NA", " ", "00A", " 00A", "00a", "Qx", "qy", "007"]
_VALUE_POOLS = {
    "id": [*range(-2, 40), 7, 7, 7, 2**62],
    "place_id": _PLACE_IDS,
    "parent_id": [None, 98, *range(1, 16)],
    "first_name": [None, " ", "Bob", "bob\t", "Bo", "Rob", "Zoë", "Zoe", "𝒵oe"],
    "last_name": [None, "", " NA ", "Ray", "RAY", "Rays"],
    "emails": [
        None,
        "N/A",
        "\u3000",
        "bob",
        "Bob@Alder.example",
        "bob@alder.example ",
        "a_b@birch.example; c@alder.example",
        "x@y",
        "x@",
        "a@b.c,",
        "a b@c.d",
        "a@..b",
        "finance@x.example",
    ],
    "phone": [None, "555-0101", " 555-0101"],
    "url": [
        None,
        "HTTPS://www.Alder.example/x",
        "www.www.birch.example",
        "birch.example:80",
        "http://y?q",
        " ",
    ],
    "title": [
        None,
        "nan",
        "\x1c",
        "Finance Director",
        "FINANCE DIRECTOR\xa0",
        "Director of Financing",
        "Refinance Clerk",
        "Mayor",
        'Clerk, "acting"\nnights',
        "50% IT_support\\desk",
        "land-use_vice-chair 2.0",
        "the of",
        "Técnico 😀 x",
        "a\r\nb\rc",
    ],
    "department": [None, "Finance", "finance", "Police"],
    "created_at": [
        None,
        "",
        "soon",
        "2024-02-30",
        "2024-02-29",
        "(est.) 2024-02-29 (import)",
        "2024-02-29 00:00:00",
        "2024-01-31T23:30:00.5-05:00",
        "2024-03-31 22:00:00Z",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00",
        "2024-3-5",
        "Tue Mar 05 2024 10:00:00 GMT-0500 (Eastern\nStandard Time)",
        "Sun Foo 05 2024 10:00:00 GMT+0000",
        "2024-03-05 10:00:00 (UTC",
        "1969-12-31 23:59:59.999999",
        "0001-01-02",
        "9999-12-30",
    ],
    "state_abbr": [None, "QB", "qb", " XB", " "],
    "lat": [None, math.nan, 39.5, 39.0, 39.0, 90.0, 91.0, -120.0],
    "long": [None, -98.0, -98.5, -97.5, -180.0, 180.0, -110.0],
    "pop_estimate_2022": [None, -1, 0, 10_000, 10_001, 25_000, 29_999],
    "place_fips": [None, "00123"],
    "sum_lev": [None, "050", "162\n"],
    "lsadc": [None],
    "display_name": [None, "City of Orton", "CITY OF ORTON", "Birch Town"],
    "address": [None, '1 "Main" St,\nOrton', "#N/A"],
    "name": [
        None,
        " ",
        "Accela",
        "accela ",
        "Open Permits",
        "WordPress",
        "e-Pay 2.0",
        "Ünix",
    ],
    "type": [None, "CMS", "payment"],
    "sfdc_id": _EXTERNAL_IDS,
    "hubspot_id": _EXTERNAL_IDS,
    "external_id": _EXTERNAL_IDS[1:],
    "tenant": ["a", "b", " a", "c"],
    "owner_name": [None, "Bobbie Fox", " BOB", "Ann"],
}
_NUMERIC_STRINGS = [
    "",
    "NA",
    " 2 ",
    "3.0",
    "4.",
    "+5",
    "2.5",
    "1,200",
    "1e3",
    "1e999",
    "inf",
    "0x1",
    "1d",
    "9" * 19,
]
_QUERIES = [None, "", "the", "FINANCES directors", "bob", "use accela", "2.0"]
_TERMS = [
    None,
    "",
    "%",
    "_",
    " FINANCE ",
    "bob",
    "b_b@",
    "50\\%",
    "t\\_s",
    "\\\\",
    "\\clerk",
    "c%r%k",
    "😀 _",
    "'",
    "x\\",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every raw table, keyed by table name."""
    rng = random.Random(seed)

    def generate_records(columns: list[str], count: int) -> list[dict]:
        """Generate a mix of new records and copies of earlier records with at most one value resampled."""
        records: list[dict] = []
        for _ in range(count):
            new_record = {name: rng.choice(_VALUE_POOLS[name]) for name in columns}
            column = rng.choice(
                [
                    *columns,
                    columns[0],
                    "place_id" if "place_id" in columns else columns[0],
                ]
            )
            records.append(
                rng.choice(records) | {column: new_record[column]}
                if records and rng.random() < 0.5
                else new_record
            )
        return records

    def generate_change_feed(columns: list[str], count: int) -> list[dict]:
        keyed_records = [
            record
            for record in generate_records(columns, count)
            if record[columns[0]] is not None
        ]
        changes = [
            make_change_record(
                change_id, rng.choice(["insert", "update", "delete"]), *times, **record
            )
            for change_id, record in enumerate(keyed_records)
            for times in [
                (
                    rng.choice([150, 160.5, 160.75, 170]),
                    rng.choice([0, -0.0001, 1 / 6, 0.17, 30]),
                )
            ]
        ]
        return changes + rng.sample(changes, len(changes) // 4)

    def generate_csv(columns: list[str], count: int) -> str:
        header = rng.sample(columns, len(columns))[
            : max(2, len(columns) - rng.randrange(2))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            [rng.choice([name, name.upper()]) for name in [*header, "Verified"]]
        )
        for record in generate_records(columns, count):
            fields = [
                rng.choice(_NUMERIC_STRINGS) if rng.random() < 0.1 else record[name]
                for name in header
            ]
            writer.writerow(
                [*fields, rng.choice(["TRUE", "false "])][
                    : rng.choice([0, 2, *[len(header) + 1] * 8])
                ]
            )
        return rng.choice(["", "\ufeff"]) + buffer.getvalue()

    techstack_columns = ["place_id", "name", "type"]
    files = [
        *(("contacts", generate_csv(CONTACTS.names[1:], 30)) for _ in range(2)),
        *(("entities", generate_csv(ENTITIES.names, 12)) for _ in range(2)),
        ("techstacks", generate_csv(techstack_columns, 30)),
        ("customera", generate_csv(["sfdc_id", "place_id"], 8)),
        ("customerb", "hubspot_id,place_id\n"),
        ("contacts", 'place_id,title\n1,5" pipe\n2,"a"b"\n\n3,"x\n\n""y"""\n'),
        ("contacts", 'id,title\n1,"never closed\n'),
        ("entities", "\n"),
        ("entities", "place_id,PLACE_ID\n1,2\n"),
        ("techstacks", "place_id,name\n1,a,b\n"),
    ]
    search_fields = ["title", "emails", "hubspot_id"]
    requests = [
        *(
            {"kind": "contains", "field_name": field, "term": term}
            for field in search_fields
            for term in _TERMS
        ),
        *(
            {"kind": "contains", "field_name": field, "term": "1"}
            for field in (None, "Title", "lat", "document")
        ),
        *({"kind": "text", "term": term} for term in _QUERIES),
        *({"kind": "crm", "term": term} for term in (None, "A", " all ", "c")),
        *(
            {
                "kind": "range",
                "field_name": field,
                "comparison": comparison,
                "threshold": threshold,
            }
            for field in ("pop_estimate_2022", "lat")
            for comparison, threshold in [
                (">", 10_000.5),
                (">=", -0.5),
                ("<", math.inf),
                ("<=", math.nan),
                ("=", 1.0),
            ]
        ),
        {
            "kind": "filter",
            "term": "bob",
            "tech_term": "a o",
            "comparison": ">",
            "threshold": 0.0,
        },
        {"kind": "Text", "term": "mayor"},
    ]
    return {
        "contacts": generate_records(CONTACTS.names, 300),
        "entities": generate_records(ENTITIES.names, 24),
        "techstacks": [
            {"row_no": 100 - index, **record}
            for index, record in enumerate(generate_records(techstack_columns, 90))
        ],
        **{
            name: generate_records(RAW_SCHEMAS[name].names, 10)
            for name in (*MAPPING_TABLES, "crm_accounts")
        },
        "csv_lines": make_csv_line_records(files),
        "contact_changes": generate_change_feed(CONTACTS.names, 60),
        "entity_changes": generate_change_feed(ENTITIES.names, 6),
        "techstack_changes": generate_change_feed(techstack_columns, 20),
        "search_requests": [
            {"request_id": request_id, **request}
            for request_id, request in enumerate(requests)
        ],
        "mapping_changes": generate_change_feed(
            ["external_id", "tenant", "place_id"], 16
        ),
    }
