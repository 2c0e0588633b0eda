"""Small synthetic test tables. All rows, including the malformed text, are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slatecraft.sources.schemas import SCHEMAS

NAN = float("nan")
LARGEST_ID = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_NUMBERS = [
    *(None, "", " ", "-0", "007", " 12\t", "\r\n3\n", "1.50", "-0.25", "0" * 30 + "4"),
    *(
        "+1",
        "1e3",
        "1.",
        ".5",
        "1d",
        "NaN",
        "Infinity",
        "-",
        "--1",
        "1 2",
        "1,2",
        '"1"',
        "1\\",
    ),
    *(
        "#1",
        "0x1F",
        "\u0661",
        "1\u00a0",
        "\x0b1",
        "1\ufffd",
        "n/a",
        "5\r",
        "\x00",
        "1\x002",
    ),
    *("\ufeff1", "1\u2028", "1\x85", '"', '1"\n2', "\\N", "null"),
    *(str(LARGEST_ID), str(LARGEST_ID + 1), str(-LARGEST_ID - 1), str(-LARGEST_ID - 2)),
]

EDGE_CASE_LISTS = [
    *(
        None,
        "",
        "[]",
        "[ ]",
        "[1 2\n 3]",
        "[1\t2\r\n2]",
        "1 2]",
        "[[1] [2]]",
        "[1][2]",
        "[-3 04]",
    ),
    *(
        "[1, 2]",
        "[1 nan]",
        "[1 ... 9]",
        "[1-2]",
        "[1.0]",
        "[1\r2]",
        '["1"]',
        "[1\x002]",
    ),
    f"[1 {LARGEST_ID + 1}]",
    "[" + " ".join(map(str, range(5000))) + "]",
]

EDGE_CASE_REQUEST_BODIES = [
    *(
        None,
        "",
        "[]",
        "[[]]",
        "[1,2]",
        "[[1]]",
        "[[1,2,3]]",
        "[[1,2],]",
        "[[1,2]",
        "[[1,2]]x",
    ),
    *(
        "[[1,2]][[1,2]]",
        '[["1",2]]',
        "[[1,null]]",
        "[[1,2.0]]",
        "[[1,2e0]]",
        "[[01,2]]",
    ),
    *(
        "[[+1,2]]",
        "[[1 1,2]]",
        "[[[1,2]]]",
        '{"pairs":[[1,2]]}',
        "[[true,2]]",
        "[[1,2],null]",
    ),
    *(" [ [ 1 ,\t2 ]\r\n,[1,2] ]\n", "[[-0,-1]]", "[[1,-1]]", f"[[{LARGEST_ID},2]]"),
    *(f"[[1,2],[{LARGEST_ID + 1},2]]", f"[[1,{-LARGEST_ID - 1}]]"),
    "[" + ",".join(f"[{n % 30},{n % 23}]" for n in range(4000)) + "]",
]


def ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 UTC timestamp to epoch milliseconds."""
    return (
        dt.datetime.fromisoformat(iso_timestamp) - dt.datetime(1970, 1, 1)
    ) // dt.timedelta(0, 0, 1000)


def event(
    timestamp: int | str, user: int, series: int, slate: int | None = -1, **overrides
) -> dict:
    """Build an `interactions` row that defaults to a movie view."""
    return {
        "utc_ts_milliseconds": (
            ms(timestamp) if isinstance(timestamp, str) else timestamp
        ),
        "user_id": user,
        "item_id": series,
        "series_id": series,
        "item_type": 0,
        "recommendation_id": slate,
        "interaction_type": 0,
        **overrides,
    }


def make_slate(slate_id: int, items: list | None, **fields) -> dict:
    """Build an `impressions` row."""
    return {"recommendation_id": slate_id, "recommended_series_list": items, **fields}


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table as a directory of two Parquet part files."""
    for name, rows in tables.items():
        for part in (0, 1):
            write_file(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with duplicates, ties, nulls, unknown codes and boundary values."""
    rng = random.Random(seed)
    impressions = _generate_edge_case_slates(rng)
    interactions = _generate_edge_case_events(rng, impressions)
    lines = [
        f"{a},{b},{c}"
        for text in EDGE_CASE_NUMBERS
        for a, b, c in ((text, 2, 1), (1, 2, text))
    ]
    lines += [
        None,
        "",
        "1,2",
        "1,2,1,",
        "1;2;1",
        "user,item,target",
        "1, 2, 0.0\r",
        "1,2,1",
    ] * 2
    requests = [
        {"request_id": n, "received_at": dt.datetime(2019, 4, 1), "body": body}
        for n, body in enumerate(
            EDGE_CASE_REQUEST_BODIES + [f"[[{n},{n}],[{n},3]]" for n in range(35)]
        )
    ]
    return {
        "interactions": interactions,
        "impressions": impressions,
        "impressions_unlinked": [
            {**row, "user_id": rng.randrange(40)} for row in impressions
        ]
        * 2,
        "interactions_csv": _to_export_records(rng, "interactions_csv", interactions),
        "impressions_csv": _to_export_records(rng, "impressions_csv", impressions)
        + [make_slate(str(900 + n), text) for n, text in enumerate(EDGE_CASE_LISTS)],
        "triple_lines": [{"line_id": n, "line": line} for n, line in enumerate(lines)],
        "score_requests": requests + requests[::3],
        **_generate_edge_case_model(rng),
    }


def _generate_edge_case_slates(rng: random.Random) -> list[dict]:
    series_ids = [*range(20), None, -1, LARGEST_ID]
    rows = [
        make_slate(
            rng.randrange(130),
            rng.choice(
                [None, [], [None] * 6]
                + [rng.choices(series_ids, k=rng.randint(1, 9))] * 20
            ),
            row_position=rng.choice([None, 0, 1, 5]),
            recommendation_list_length=rng.choice([None, -1, 3, 10, 12, 40]),
        )
        for _ in range(160)
    ]
    rare_item_slates = [make_slate(200 + n, [1, 2, 3, 4, 100 + n]) for n in range(40)]
    return rows + rows[:15] + rare_item_slates


def _generate_edge_case_events(rng: random.Random, slates: list[dict]) -> list[dict]:
    boundary_times = [
        ms(f"2019-{day}") + offset
        for day in ("04-02", "04-09", "04-14")
        for offset in (-1, 0)
    ]
    boundary_times.append(ms("2019-03-10 02:30"))
    start, end = ms("2019-03-05"), ms("2019-04-18")
    rows = []
    for _ in range(1500):
        slate = rng.choice(slates[:-40] if rng.random() < 0.9 else slates[-40:])
        series = rng.choice(slate["recommended_series_list"] or [None])
        timestamp = (
            rng.choice(boundary_times)
            if rng.random() < 0.08
            else rng.randrange(start, end)
        )
        user = rng.choice(
            [7, rng.randrange(30), rng.choice([*range(200), -5, LARGEST_ID])]
        )
        rows.append(
            event(
                timestamp,
                user,
                rng.randrange(25) if series is None or rng.random() < 0.15 else series,
                rng.choice([None, -1, 999] + [slate["recommendation_id"]] * 12),
                item_type=rng.choice([None, -1, 1, 2, 3, 9] + [0] * 30),
                interaction_type=rng.choice([None, -1, 4, 1, 2, 2, 2, 3] + [0] * 16),
                vision_factor=rng.choice([None, NAN, -1.0, 0.0, 0.25, 0.37, 1.0, 1.3]),
                explicit_rating=rng.choice([None, NAN, -1.0, -1.0, 0.0, 2.5, 3.0, 5.0]),
                episode_number=rng.choice([None, 1]),
            )
        )
    return rows + rng.choices(rows, k=150)


def _to_export_records(rng: random.Random, table: str, rows: list[dict]) -> list[dict]:
    def serialize_field(name: str, value) -> str | None:
        if rng.random() < 0.02:
            return rng.choice(EDGE_CASE_NUMBERS)
        if isinstance(value, list):
            return (
                "["
                + "\n ".join(str(entry) for entry in value if entry is not None)
                + "]"
            )
        return None if value is None else str(value)

    fields = list(SCHEMAS[table])
    header_record = dict(zip(fields, fields))
    empty_record = {}
    records = [
        {name: serialize_field(name, row.get(name)) for name in fields} for row in rows
    ]
    edge_cases = [
        {**records[0], name: text}
        for name in (fields[1], fields[-1])
        for text in EDGE_CASE_NUMBERS
    ]
    bad_prefix_records = [
        {**records[0], fields[0]: text} for text in ("#1", "\x00", "\ufeff1", '"', "\r")
    ]
    max_value_records = [
        {**record, fields[0]: str(LARGEST_ID)} for record in records[:9]
    ]
    return [
        header_record,
        empty_record,
        *edge_cases,
        *bad_prefix_records,
        *max_value_records,
        *records,
    ]


def _generate_edge_case_model(rng: random.Random) -> dict[str, list[dict]]:
    def sample_vector(size: int = 64) -> list[float]:
        return [rng.gauss(0, 0.3) for _ in range(size)]

    users = {user: sample_vector() for user in [*range(1, 150), LARGEST_ID]} | {
        4: [0.0] * 64
    }
    items = {
        item: sample_vector() for item in [-1, *range(19), *range(100, 130), LARGEST_ID]
    }
    items |= {5: items[2], 17: items[2], 6: [0.0] * 64}
    return {
        "user_factors": [{"user_id": user, "vec": vec} for user, vec in users.items()],
        "item_factors": [
            {"series_id": item, "vec": vec} for item, vec in items.items()
        ],
        "mlp_weights": [
            {
                "layer": layer,
                "unit": unit,
                "bias": rng.gauss(0, 0.1),
                "weights": sample_vector(n_in),
            }
            for layer, (n_in, n_out) in enumerate(
                [(128, 64), (64, 32), (32, 16), (16, 1)], start=1
            )
            for unit in range(n_out)
        ],
    }
