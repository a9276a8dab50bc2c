"""Small exports of edge-case rows. All data, including the malformed text, is synthetic.

Values are drawn from short lists so that duplicate keys, ties and exact duplicate rows are frequent.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from strata.functions.text import NULL_MARKERS
from strata.queries.inputs import TABLES
from strata.schemas import CALL, DELIVERED, KEY

VALUES_BY_COLUMN = {
    "chrom": ["chr1", "chr1", "1", "chrchr1", "", None],
    "pos": ["7", "007", "+7", "10", " 9\t", "-9223372036854775808", None],
    "id": [
        "a",
        "a",
        "ab",
        "A",
        " a",
        "b",
        "c",
        ".",
        ".",
        "",
        "  ",
        "NA",
        "caf\xe9",
        "CAFE\u0301",
        None,
    ],
    "ref": ["A", "A", "A", "C", None],
    "alt": ["G", "G", "T", "G,T", "\U0001f9ec", "\uff21", None],
    "qual": [
        "30",
        "30.0",
        "3e1",
        "9",
        ".5",
        "5.",
        "-0.5",
        "-Inf",
        "+infinity",
        "nAn",
        " 1E2\n",
        None,
    ],
    "filter": ["PASS", "PASS", "pass", "q10;s50", ".", "", None],
    "info": [
        "DP=3;MQ=60",
        "DP=3;;DB;X=a=b;Y=;=z",
        'N="a,\n\n""b"\\',
        "x\r\ny",
        '"',
        "\ufeff;",
        " ",
        "null",
        None,
    ],
    "format": ["GT", "GT:DP", "GT::GQ", "", None],
    "muestra": ["bc", "bc", "c", "BC ", "s2", "", " ", None],
    "valor": ["0/1", "1|1:20", "./1:3:4:5", "00/0", "0/10|x", "./.", "", ":1", None],
    "origen": ["north", "north", "south", "North", "", None],
    "resultado": ["x", "x", "x", "y", "z", "", None],
}
INVALID_NUMBERS = {
    "pos": [
        "",
        ".",
        "1.5",
        "15.0",
        "1e5",
        "9223372036854775808",
        "\u0661",
        "1 2",
        "NA",
        "1L",
        "\x011",
    ],
    "qual": [
        "",
        ".",
        "12,5",
        "1d",
        "0x1p3",
        "+nan",
        "1_0",
        "e5",
        "\xa01",
        "NA",
        "1,2,3",
    ],
}
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 3, 5, 0, 1, 999_999),
    datetime(2025, 6, 30, 23, 59, 59, 999_999),
    datetime(2025, 7, 1),
    datetime(2025, 7, 14),
    datetime(2025, 7, 14, 23, 59, 59, 999_999),
    datetime(2025, 9, 7, 0, 30),
    datetime(2025, 10, 1),
    datetime(2026, 1, 1),
    datetime(2026, 1, 5, 5),
    datetime(9999, 12, 31, 12),
]


def _random_fields(rng, bad_share=0.0):
    fields = {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
    return fields | {
        name: rng.choice(values)
        for name, values in INVALID_NUMBERS.items()
        if rng.random() < bad_share
    }


def _random_fields_with_key(rng, bad_share=0.0):
    key = {
        name: rng.choice(
            [
                value
                for value in VALUES_BY_COLUMN[name]
                if value not in (None, *NULL_MARKERS)
            ]
        )
        for name in KEY
    }
    return _random_fields(rng, bad_share) | key


def _make_history_rows(rng, count, bad_share=0.0):
    """Generate a mix of new rows, exact duplicates, redelivered rows and rows with one column changed."""
    rows = []
    for _ in range(count):
        new_row = _random_fields(rng, bad_share) | {
            "fecha_copia": rng.choice(TIMESTAMPS)
        }
        changed_columns = rng.choice(
            [CALL, CALL, [], ["fecha_copia"], [rng.choice(CALL)]]
        )
        rows.append(
            rng.choice(rows or [new_row])
            | {name: new_row[name] for name in changed_columns}
        )
    return rows


def _make_int_row(rng, row):
    numeric_fields = {
        "pos": row["pos"] and int(row["pos"]),
        "qual": row["qual"] and float(row["qual"]),
    }
    return (
        row
        | numeric_fields
        | {
            "ingestion_id": rng.choice(["log-1", "log-2", "zz"]),
            "source_file": rng.choice("fg"),
        }
    )


def _format_csv_record(rng, fields):
    def maybe_quote(text):
        needs_quotes = (
            any(char in text for char in '",\r\n\ufeff') or rng.random() < 0.1
        )
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

    return ",".join(maybe_quote(field or "") for field in fields)


def _files(rng):
    """Return a (header line, records) pair for each delivery."""

    def make_file(
        columns=DELIVERED, extra_records=(), count=25, bad_share=0.0, **tail_overrides
    ):
        rows = [_random_fields_with_key(rng, bad_share) for _ in range(count)]
        rows += [row | tail_overrides for row in rows[:2]]
        records = [
            _format_csv_record(
                rng, [row.get(name.lower(), "extra") for name in columns]
            )
            for row in rows
        ]
        return _format_csv_record(rng, columns), [
            *records,
            "",
            "   ",
            None,
            *extra_records,
        ]

    redelivered_file = make_file()
    uppercase_file = make_file([name.upper() for name in reversed(DELIVERED)])
    key_first_columns = [
        *KEY,
        "Fecha_Copia",
        'a,"b"\nc',
        *(name for name in DELIVERED if name not in KEY),
    ]
    return [
        redelivered_file,
        (None, ["lost,record"]),
        ("\ufeff" + uppercase_file[0], uppercase_file[1]),
        make_file(key_first_columns, extra_records=["short,record,x"]),
        make_file([*DELIVERED, "ID"]),
        make_file(extra_records=["a,1,b,c,d,2,e,f,g,h,i,j,k,"]),
        make_file([" chrom", *DELIVERED[2:]]),
        ("", []),
        make_file(count=0),
        make_file(id="NA", resultado=None),
        make_file(muestra=""),
        make_file(extra_records=["chr1,1,a,A,G,1,PASS,,GT,s"]),
        (redelivered_file[0], redelivered_file[1][::-1]),
        make_file(bad_share=0.3),
        make_file(),
    ]


def _make_delivery_records(rng):
    deliveries, record_texts = [], [(999, "record,without,delivery")]
    for i, (header, records) in enumerate(_files(rng)):
        delivery_id = i * 7 % 16 - 3
        deliveries.append(
            {
                "delivery_id": delivery_id,
                "ingestion_id": f"file{delivery_id}",
                "fetched_at": datetime(2026, 1, 12, 5, 0, 0, 750_000)
                + timedelta(hours=84 * (i // 2)),
                "source_file": f"/landing/it's {delivery_id}.csv",
                "header_line": header,
            }
        )
        record_texts += [(delivery_id, record) for record in records]
    records = [
        {"record_id": 3 * position, "delivery_id": delivery_id, "record_text": text}
        for position, (delivery_id, text) in enumerate(record_texts)
    ]
    return deliveries, rng.sample(records, len(records))


def _make_backfill_records(rng, rows, extra_records):
    def format_timestamp(ts):
        suffix, offset_minutes = rng.choice(
            [("", 0), (" UTC", 0), ("Z", 0), ("-03:00", -180), ("+05:30", 330)]
        )
        return (
            ts
            and (ts + timedelta(minutes=offset_minutes)).isoformat(rng.choice(" T"))
            + suffix
        )

    formatted_rows = [
        row | {"fecha_copia": format_timestamp(row["fecha_copia"])} for row in rows
    ]
    texts = [
        "other,names",
        *(
            _format_csv_record(rng, [row[name] for name in CALL])
            for row in formatted_rows
        ),
        "",
        "  ",
        None,
        *extra_records,
    ]
    return [
        {"record_id": 2 * i, "is_header": i == 0, "record_text": text}
        for i, text in enumerate(texts)
    ]


def _make_log_rows(rng):
    delays = [-1, 0, 0, 1, 1800, 3600, 3601, 5 * 3600 - 1, 5 * 3600]
    rows = [
        {
            "fecha_proceso": rng.choice(TIMESTAMPS[2:-1]).replace(microsecond=0)
            + timedelta(seconds=rng.choice(delays)),
            "ingestion_id": f"log-{i}",
            "filas_raw": rng.choice([0, 0, 1, 50, 500]),
            "total_filas_tabla_unificado": i,
            "filas_duplicadas_removidas": -i,
            "ruta_gcs": rng.choice(["archive/N/A", "archive/xN/A", f"archive/{i}.csv"]),
            "archivo": f"{i}.csv",
            "status": rng.choice(["SUCCESS", "SUCCESS", "ERROR", "ERROR", "success"]),
            "error": rng.choice([None, "", "failed"]),
        }
        for i in range(30)
    ]
    return rows + rows[:8]


def _make_archive_records(rng, raw_rows, logs):
    """Build the archive tables and erasure requests.

    The archive holds the delivery files and some actual RAW loads, under the paths in `logs`.
    A few files have no log row, and two share the same one.
    """
    loads = [
        [row for row in raw_rows if row["fecha_copia"] == ts] for ts in TIMESTAMPS[2:-1]
    ]
    keyed_loads = [
        [
            row
            for row in load
            if all(row[name] not in (None, *NULL_MARKERS) for name in KEY)
        ]
        for load in loads
    ]
    files = [
        (
            ",".join(DELIVERED),
            [
                _format_csv_record(rng, [row[name] for name in DELIVERED])
                for row in load
            ],
        )
        for load in keyed_loads
    ]
    nonempty_runs = sorted(
        (run["fecha_proceso"], run["ingestion_id"], run["ruta_gcs"])
        for run in logs
        if run["filas_raw"]
    )
    uris = [
        next(
            (
                uri
                for ended_at, _, uri in nonempty_runs
                if ended_at >= ts.replace(microsecond=0)
            ),
            "",
        )
        for ts in TIMESTAMPS[2:-1]
    ]
    files += _files(rng)
    uris += [f"archive/{i}.csv" for i in rng.choices(range(32), k=len(files))]
    record_texts = [
        (file_id, text)
        for file_id, (_, records) in enumerate(files)
        for text in records
    ]
    return {
        "archive_files": [
            {
                "file_id": file_id,
                "archive_uri": uri,
                "archived_at": rng.choice(TIMESTAMPS[2:-1]),
                "header_line": header,
            }
            for file_id, (uri, (header, _)) in enumerate(zip(uris, files))
        ],
        "archive_records": [
            {"record_id": i, "file_id": file_id, "record_text": text}
            for i, (file_id, text) in enumerate(record_texts)
        ],
        "withdrawn_samples": [
            {
                "request_id": request_id,
                "muestra": name,
                "requested_at": rng.choice(TIMESTAMPS),
            }
            for request_id, name in enumerate(
                [" Bc", "bc", "CAFE\u0301", "never sent", " ", None]
            )
        ],
    }


def make_edge_case_tables(faulty=False, seed=1):
    """Generate rows for every table, keyed by table name.

    If `faulty`, RAW and the weekly batch contain invalid numbers and the backfill has a malformed record.
    """
    rng = random.Random(seed)
    raw_rows = _make_history_rows(rng, 600, bad_share=0.1 * faulty)
    raw_rows.append(
        raw_rows[0] | {"id": "long", "info": "NOTE=" + 'long, "text"\n' * 8_000}
    )
    deliveries, records = _make_delivery_records(rng)
    valid_rows = _make_history_rows(rng, 250) + (
        [] if faulty else rng.choices(raw_rows, k=250)
    )
    tables = {
        "variant_raw": raw_rows,
        "variant_int": [_make_int_row(rng, row) for row in valid_rows],
        "stalled_raw": _make_history_rows(rng, 300, bad_share=0.2)
        + rng.choices(raw_rows, k=100),
        "weekly_batch": [_random_fields_with_key(rng, 0.1 * faulty) for _ in range(60)]
        * 2,
        "deliveries": deliveries,
        "delivery_records": records,
        "backfill_records": _make_backfill_records(
            rng, rng.choices(raw_rows, k=150) + raw_rows[-1:], ["too,short"] * faulty
        ),
        "run_logs": _make_log_rows(rng),
    }
    return tables | _make_archive_records(rng, raw_rows, tables["run_logs"])


def write_export(export_dir: Path, tables) -> str:
    """Write an export as Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(
            arrow_table, export_dir / f"{name}.parquet", row_group_size=5_000
        )
    return str(export_dir)


def run_sql(statement: str, export_dir: str, tables=TABLES) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables of an export."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()
