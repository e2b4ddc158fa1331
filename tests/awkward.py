"""A small synthetic catalog covering the edge cases and dirty data that the schemas allow."""

import random
from datetime import UTC, datetime, timedelta

from waxledger.sources.schemas import (
    CATALOG_COLUMNS,
    SOURCE_ORDER_COLUMN,
    get_data_columns,
)

RELEASE_IDS = [*range(1, 260), 0, -7, -70_000, 70_000, 2**40, 2**63 - 1]
SKEWED_RELEASE_ID = 5

TITLES = [
    None,
    "",
    " ",
    "Blue",
    "blue ",
    " BLUE\u3000",
    "Blue  Note",
    "blue\tnote",
    "É",
    "E\u0301",
    'a,"b"\nc\\',
    "𝄞",
]
DATES = [
    None,
    "",
    "1990",
    "1990-05-01",
    "1991",
    "1992-00",
    "1995",
    "2001",
    "0000",
    "199?",
    " 1993",
    "２００３",
    "0001",
]
GENRES = [
    None,
    "",
    "Rock",
    "Rock",
    "Rock",
    "rock",
    "Jazz",
    "Jazz",
    "Folk, World",
    "b|c",
    "c",
    "\uffee",
    "𝄞",
]
STYLES = [
    None,
    "",
    "Punk",
    "Punk",
    "Punk",
    "punk",
    "Bop",
    "Bop",
    "Dub ",
    "a",
    "a|b",
    "\uffee",
    "𝄞",
]
LABELS = [
    None,
    "",
    " ",
    "Not On Label",
    "Not On Label (x)",
    "not on label",
    "Big",
    "Big",
    "Big",
    "BIG",
    "big\xa0",
]
LABELS += ["\uffee", "𝄞", *(f"Label {i}" for i in range(8))]
DURATIONS = [
    "3:45",
    "2:75",
    "0:00",
    "10:01",
    " 4 : 05 ",
    "4:\xa010\n",
    "1 2:3 4",
    "0000000000000000000003:07",
]
INVALID_DURATIONS = [
    None,
    "",
    " ",
    "245",
    ":30",
    "1:02:03",
    "-1:00",
    "۳:۴۵",
    "３:４５",
    "𝟑:45",
    "9" * 20 + ":00",
]
INVALID_DURATIONS += ["153722867280912930:08", "3:45\u200b"]
URLS = [
    None,
    "",
    "https://a.example/x",
    " HTTP://WWW.A.example:80 ",
    "http://www.www.b.example?q",
    "b.example",
]
URLS += [
    "https://",
    "https://www.",
    "see https://a.example",
    "https://c.example\n#x",
    "ftp://a.example",
]
FORMATS = [
    None,
    "",
    "LP; Album",
    '12"; EP',
    '7"',
    "Self-Help",
    "L.P.",
    "ＬＰ",
    "12”",
    "mini-ALBUM",
]

STYLE_ATTRIBUTES = [
    ("Rock | Punk", 180.0, 40.0),
    ("Rock | Punk", 180.0, 40.0),
    ("\tRock\xa0|Punk ", 0.0, None),
    ("Jazz|Bop", None, 95.0),
    ("Jazz|Punk", float("nan"), float("inf")),
    ("Rock|Bop|extra", float("-inf"), float("nan")),
    ("|", 60.0, 0.0),
    ("Rock", 100.0, 10.0),
    ("", 1.0, 1.0),
    (None, 2.0, 2.0),
    ("𝄞|𝄞", 90.0, 5.0),
    ("\uffee|Dub ", 70.0, 20.0),
]

# Intentionally malformed and edge-case files.
OTHER_FILES = {
    "damaged.csv": [
        "id,name",
        '1,12" Plant',
        '2,"open',
        '3,"a"b',
        "4,a,b",
        "5",
        "x,fine",
        '"",fine',
        "6,a\nb",
    ],
    "wide.csv": ["a,b", "1,2", "1,2,3"],
    "broken_header.csv": ['a,"b', "1,2", '"'],
    "stray_header.csv": ['a,b"c', "1,2"],
    "header_only.csv": ["release_id,width"],
    "names.csv": ['a,A,,a,"x.y `z`",src_ord', "1,2,3,4,5,6", ""],
    "inferred.csv": [
        "flag,whole,real,blank,day,huge",
        *(
            f'{"TRUE" if n % 2 else "false"},-{n},{n}.5e1,"",2020-01-01,{10**19 + n}'
            for n in range(100)
        ),
        "yes,1.5,.5,late,1,x",
        "true, 1,1.",
    ],
    "old/releases.csv": ["id", "1"],
    "UPPER.CSV": ["id", "x"],
    "readme.txt": ['Not "CSV'],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    existing = _rows(rng, RELEASE_IDS, range(1, 40))
    for table, rows in existing.items():
        if SOURCE_ORDER_COLUMN in CATALOG_COLUMNS[table]:
            existing[table] = [
                (order, *row)
                for order, row in zip(rng.sample(range(-5, 5000), len(rows)), rows)
            ]
    incoming = _rows(
        rng,
        [*rng.choices(RELEASE_IDS, k=40), *range(300, 312), 300, None],
        [1, 1, 2, 50, None],
    )
    incoming["releases"] += rng.sample(existing["releases"], 5)
    files = {
        f"{table}.csv": _to_csv_records(rng, table, rows)
        for table, rows in incoming.items()
    } | OTHER_FILES
    records = [(name, text) for name, texts in files.items() for text in texts]
    indexed = [(3 * i - 10, *record) for i, record in enumerate(records)]
    return existing | {
        "style_attributes": STYLE_ATTRIBUTES,
        "csv_records": rng.sample(indexed, len(indexed)),
    }


def _rows(rng: random.Random, release_ids, artist_ids) -> dict[str, list[tuple]]:
    pick = rng.choice
    start = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, tzinfo=UTC),
        *(start + timedelta(hours=12 * n) for n in range(30)),
    ]
    artists = [None, 194, 194, 194, 999, -3, *range(1, 40)]

    def make_child_rows(counts, make_fields) -> list[tuple]:
        rows = [
            (parent_id, *make_fields())
            for parent_id in [*release_ids, None, 9999]
            for _ in range(pick(counts))
        ]
        return rows + rng.sample(rows, len(rows) // 20)

    def make_label() -> str | None:
        return pick(LABELS) if rng.random() < 0.9 else f"Small {rng.randrange(15)}"

    def make_credit() -> tuple:
        return (
            pick(artists),
            pick([0, 0, 0, 1, None]),
            pick([1, 1, 2, 0, None]),
            pick([None, "Mixed By"]),
            None,
        )

    return {
        "releases": [
            (
                key,
                pick(TITLES),
                pick(DATES),
                pick([None, "", "UK", "uk"]),
                master_id,
                pick(timestamps),
                pick(TITLES),
            )
            for key in release_ids
            for master_id in [pick([None, -1, *[0] * 24, *range(1, 12)])]
        ],
        "release_artist": make_child_rows([0, 1, 1, 2, 2, 3, 4], make_credit)
        + [(SKEWED_RELEASE_ID, *make_credit()) for _ in range(150)],
        "release_genre": make_child_rows([0, 1, 1, 1, 2, 3], lambda: [pick(GENRES)]),
        "release_style": make_child_rows([0, 1, 1, 2, 2, 4], lambda: [pick(STYLES)]),
        "release_label": make_child_rows(
            [0, 2, 2, 3, 4], lambda: [make_label(), pick([None, "none"])]
        ),
        "release_format": make_child_rows(
            [0, 1, 2], lambda: [pick([None, "Vinyl"]), pick(FORMATS)]
        ),
        "release_track": make_child_rows(
            [0, 1, 2, 5],
            lambda: [pick([None, 1, 2]), None, pick(DURATIONS * 4 + INVALID_DURATIONS)],
        ),
        "release_video": make_child_rows(
            [0, 0, 1, 3], lambda: [pick([None, -1, 200]), pick(TITLES), pick(URLS)]
        ),
        "artist": [(key, pick(TITLES), pick(TITLES)) for key in artist_ids],
        "artist_url": [(pick(artists), pick(URLS)) for _ in range(50)],
    }


def _to_csv_records(rng: random.Random, table: str, rows: list[tuple]) -> list[str]:
    """Serialize rows as CSV records with shuffled columns, some invalid values and some truncated records."""
    dtypes = get_data_columns(table)
    column_order = rng.sample(range(len(dtypes)), len(dtypes))
    dirty_values = {
        "bigint": ["n/a", "7.5", " 1", "+1", "9" * 19, '""', '"12"'],
        "timestamp": [
            "2023-02-30 00:00:00",
            "2023-01-01",
            "2023-01-01T00:00:00",
            "2023-1-1 0:0:0",
        ],
    }

    def format_field(value, dtype: str) -> str:
        if dtype in dirty_values and rng.random() < 0.06:
            return rng.choice(dirty_values[dtype])
        if value is None:
            return ""
        text = (
            value.strftime("%Y-%m-%d %H:%M:%S") if dtype == "timestamp" else str(value)
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if not text or set(text) & set('",\n')
            else text
        )

    records = [
        list(dtypes),
        *([format_field(*cell) for cell in zip(row, dtypes.values())] for row in rows),
    ]
    return [
        ",".join(
            record[col_idx]
            for col_idx in (column_order[:-1] if row_idx % 17 == 16 else column_order)
        )
        for row_idx, record in enumerate(records)
    ]
