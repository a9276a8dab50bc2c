"""Pieces of DuckDB SQL that several queries' statements share. Functions return a subquery."""

from strata.functions.text import NULL_MARKERS
from strata.schemas import CALL, DELIVERED, KEY, LINEAGE, PAYLOAD


def listed(
    names: tuple[str, ...], template: str = '"{0}"', separator: str = ", "
) -> str:
    return separator.join(template.format(name) for name in names)


KEYS = listed(KEY)
PAYLOADS = listed(PAYLOAD)
CALLS = listed(CALL)
COMPLETE = listed(KEY, "{0} IS NOT NULL", " AND ")
KEYLESS = listed(KEY, "{0} IS NULL OR {0} = ''", " OR ")
NAMED = "trim(id, ' ') <> '' AND id <> '.'"
NEWEST_FIRST = "fecha_copia DESC NULLS LAST, " + listed(PAYLOAD, '"{0}" NULLS LAST')

POS = "TRY_CAST(regexp_extract(pos, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS BIGINT)"
QUAL = """TRY_CAST(regexp_extract(lower(qual),
    '^[[:space:]]*([+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan)[[:space:]]*$', 1) AS DOUBLE)"""
BAD_POS = f"(pos IS NOT NULL AND {POS} IS NULL)"
BAD_QUAL = f"(qual IS NOT NULL AND {QUAL} IS NULL)"
BAD = f"({BAD_POS} OR {BAD_QUAL})"


def same(names: tuple[str, ...], left: str, right: str) -> str:
    return (
        "("
        + listed(names, f'{left}."{{0}}" IS NOT DISTINCT FROM {right}."{{0}}"', " AND ")
        + ")"
    )


def typed(raw: str) -> str:
    return f"(SELECT * REPLACE ({POS} AS pos, {QUAL} AS qual) FROM {raw})"


def all_numbers_good(raw: str) -> str:
    return f"NOT EXISTS (FROM {raw} WHERE {BAD})"


def newest(calls: str, with_lineage: bool = False) -> str:
    order = f"{NEWEST_FIRST}, {listed(LINEAGE)}" if with_lineage else NEWEST_FIRST
    return f"(FROM {calls} QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY {order}) = 1)"


def merge_source(
    raw: str, ingestion_id: str, source_file: str, only_if: str = "true"
) -> str:
    lineage = f"'{ingestion_id}' AS ingestion_id, '{source_file}' AS source_file"
    return f"(SELECT {CALLS}, {lineage} FROM {newest(typed(raw))} WHERE {only_if})"


def merged(source: str, only_if: str = "true") -> str:
    """`variant_int` after a merge of `source`; `only_if` sees the rows as `t` and `s`."""
    matches = listed(KEY, "t.{0} = s.{0}", " AND ")
    return f"""(WITH s AS {source}
        SELECT s.* FROM variant_int t JOIN s ON {matches} AND {only_if}
        UNION ALL FROM variant_int t WHERE NOT EXISTS (FROM s WHERE {matches} AND {only_if})
        UNION ALL FROM s WHERE NOT EXISTS (FROM variant_int t WHERE {matches}))"""


def changed_columns(left: str, right: str) -> str:
    template = f"""CASE WHEN {left}."{{0}}" IS DISTINCT FROM {right}."{{0}}" THEN '{{0}}' END"""
    return f"concat_ws(',', {listed(PAYLOAD, template)})"


def differences(old: str, new: str) -> str:
    """The keys that differ between two tables with one row per key."""
    return f"""(
        SELECT {listed(KEY, "coalesce(a.{0}, b.{0}) AS {0}")},
            CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
                WHEN {same(PAYLOAD, "a", "b")} THEN 'resent' ELSE 'changed' END AS change_type,
            CASE WHEN change_type = 'changed' THEN {changed_columns("a", "b")} END AS changed_columns,
            a.fecha_copia AS old_time, b.fecha_copia AS new_time
        FROM (SELECT *, true AS in_old FROM {old}) a
        FULL JOIN (SELECT *, true AS in_new FROM {new}) b ON {same(KEY, "a", "b")}
        WHERE change_type <> 'resent' OR old_time IS DISTINCT FROM new_time)"""


def loading_runs(calls: str) -> str:
    """The loading run of each copy time in `calls` that has one."""
    return f"""(
        SELECT fecha_copia, ingestion_id AS loaded_by, archivo AS loaded_file, ruta_gcs AS archive_path
        FROM (SELECT DISTINCT fecha_copia, date_trunc('second', fecha_copia) AS cut FROM {calls})
        JOIN run_logs ON filas_raw > 0 AND fecha_proceso BETWEEN cut AND cut + INTERVAL 1 HOUR
        QUALIFY row_number() OVER (PARTITION BY fecha_copia ORDER BY fecha_proceso, ingestion_id) = 1)"""


def fields(record: str) -> str:
    """The unquoted fields of a CSV record as a list."""
    return f"""[CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({record} || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)]"""


def _null_markers_removed(cells: str) -> str:
    cleaned = listed(
        DELIVERED,
        f'CASE WHEN "{{0}}" NOT IN {NULL_MARKERS} THEN "{{0}}" END AS "{{0}}"',
    )
    return f"(SELECT * REPLACE ({cleaned}) FROM {cells})"


TYPED_RAW = typed("variant_raw")
FINAL = newest("variant_int", with_lineage=True)

BATCH = _null_markers_removed("weekly_batch")
BATCH_IS_ACCEPTED = f"(SELECT coalesce(bool_and({COMPLETE}), false) FROM {BATCH})"
APPENDED_BATCH = f"""(SELECT {CALLS} FROM (SELECT *, TIMESTAMP '2026-01-05 05:00:00' AS fecha_copia FROM {BATCH})
    WHERE {BATCH_IS_ACCEPTED})"""


def _files(headers: str, records: str) -> str:
    """Common table expressions: `files`, `file_rows`, `verdicts` and `accepted_rows`."""
    return f"""
files AS (
    SELECT *, len(list_distinct(names)) < len(names) AS repeats_name,
        CASE WHEN names IS NOT NULL THEN
            coalesce(array_to_string([n FOR n IN {sorted(DELIVERED)} IF NOT list_contains(names, n)], ','), '')
        END AS missing_columns
    FROM (SELECT *, {fields("lower(regexp_replace(header_line, '^' || chr(65279), ''))")} AS names FROM {headers})
),
file_cells AS (
    SELECT * EXCLUDE (cells), fetched_at AS fecha_copia, len(cells) > len(names) AS too_long,
        {listed(DELIVERED, '''cells[list_position(names, '{0}')] AS "{0}" ''')}
    FROM files JOIN (SELECT *, {fields("record_text")} AS cells FROM {records}) USING (delivery_id)
    WHERE header_line IS NOT NULL AND trim(record_text, ' ') <> ''
),
file_rows AS {_null_markers_removed("file_cells")},
verdicts AS (
    SELECT files.*, coalesce(row_count, 0) AS row_count, has_bad_number, CASE
        WHEN header_line IS NULL THEN 'EMPTY_FILE'
        WHEN repeats_name OR too_long THEN 'MALFORMED'
        WHEN missing_columns <> '' THEN 'MISSING_COLUMNS'
        WHEN row_count IS NULL THEN 'NO_ROWS'
        WHEN ids < row_count THEN 'EMPTY_ID'
        WHEN samples < row_count THEN 'EMPTY_MUESTRA'
        WHEN results < row_count THEN 'EMPTY_RESULTADO' END AS fault
    FROM files LEFT JOIN (
        SELECT delivery_id, count(*) AS row_count, bool_or(too_long) AS too_long, bool_or({BAD}) AS has_bad_number,
            count(id) AS ids, count(muestra) AS samples, count(resultado) AS results
        FROM file_rows GROUP BY delivery_id
    ) USING (delivery_id)
),
accepted_rows AS (FROM file_rows WHERE delivery_id IN (SELECT delivery_id FROM verdicts WHERE fault IS NULL))"""


WAITING_FILES = _files("deliveries", "delivery_records")
ARCHIVED_FILES = _files(
    "(SELECT file_id AS delivery_id, archived_at AS fetched_at, archive_uri, header_line FROM archive_files)",
    "(SELECT file_id AS delivery_id, record_text FROM archive_records)",
)

# Common table expressions that end in `history`: the rows of the historical file, none if one is broken.
HISTORY_FILE = rf"""
history_text AS (
    SELECT len(cells) AS width,
        {", ".join(f'''nullif(cells[{at}], '') AS "{name}" ''' for at, name in enumerate(CALL, 1))}
    FROM (SELECT *, {fields("record_text")} AS cells FROM backfill_records)
    WHERE NOT is_header AND trim(record_text, ' ') <> ''
),
history_parsed AS (
    SELECT *, TRY_CAST(parts.wall_time AS TIMESTAMP) - to_minutes(coalesce(
        TRY_CAST(parts.sign || parts.hours AS INT) * 60 + TRY_CAST(parts.sign || parts.minutes AS INT), 0)) AS copied_at
    FROM (SELECT *, regexp_extract(fecha_copia,
        '^(\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:[.]\d{{1,6}})?)(?: UTC|Z|([+-])(\d\d):(\d\d))?$',
        ['wall_time', 'sign', 'hours', 'minutes']) AS parts FROM history_text)
),
history AS (
    SELECT {CALLS} FROM (SELECT * REPLACE (copied_at AS fecha_copia) FROM history_parsed)
    WHERE NOT EXISTS (FROM history_parsed WHERE width <> 14 OR (fecha_copia IS NOT NULL AND copied_at IS NULL))
)"""
