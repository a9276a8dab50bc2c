"""Report edge cases that the shared test exports are too small or too sparse to cover."""

import random
from datetime import datetime, timedelta

from strata import schemas
from strata.operators import skew
from strata.queries import controls, history, loading
from strata.queries.catalog import get_query_sql
from strata.reports.calls import compute_genotype_metrics, count_reclassifications
from strata.reports.controls import check_integrity
from strata.reports.history import differences, find_delivery_gaps
from strata.reports.reconciliation import compare_batch_to_final
from strata.schemas import DELIVERED
from tests.odd_tables import make_edge_case_tables, run_sql, write_export
from tests.support import (
    as_multiset,
    make_raw_row,
    make_df,
    make_int_row,
    monday,
    records,
    session_with,
    values,
)


def assert_query_matches_sql(query, spark, export):
    expected = run_sql(get_query_sql(query), export).to_pylist()
    assert expected and as_multiset(records(query(spark, export))) == as_multiset(
        expected
    )


def test_hot_key_versions_are_merged_across_periods(spark, tmp_path):
    rng = random.Random(1)

    def make_random_row(variant):
        minute = rng.randrange(600)
        quality = "1" if 170 < minute < 370 else rng.choice("123")
        return make_raw_row(
            variant, fecha_copia=monday(0) + timedelta(minutes=minute), qual=quality
        )

    export = write_export(
        tmp_path,
        {
            "variant_raw": [
                make_random_row(variant)
                for variant in ["hot", None] * 400 + ["usual"] * 5
            ]
        },
    )
    assert_query_matches_sql(
        history.key_version_history,
        session_with(spark, {skew.HOT_ROWS_SETTING: 100}),
        export,
    )


def test_delivery_overlap_handles_more_files_than_bitmask_width(spark, tmp_path):
    rng = random.Random(1)
    base_header = {"source_file": "f.csv", "header_line": ",".join(DELIVERED)}
    headers = [
        base_header
        | {
            "delivery_id": i,
            "ingestion_id": str(i),
            "fetched_at": monday(rng.randrange(50)),
        }
        for i in range(128)
    ]
    lines = [
        ",".join(map(make_raw_row(rng.choice("abcdef")).get, DELIVERED))
        for _ in range(2 * len(headers))
    ]
    rows = [
        {"record_id": i, "delivery_id": i // 2, "record_text": line}
        for i, line in enumerate(lines)
    ]
    export = write_export(tmp_path, {"deliveries": headers, "delivery_records": rows})
    assert_query_matches_sql(loading.delivery_overlap, spark, export)


def test_latest_runs_are_sorted_newest_first(spark, tmp_path):
    export = write_export(tmp_path, {"run_logs": make_edge_case_tables()["run_logs"]})
    assert (
        records(controls.latest_runs(spark, export))
        == run_sql(controls.LATEST_RUNS_SQL, export).to_pylist()
    )


def test_version_diff_reports_every_change_type(spark):
    old_rows = [
        make_int_row(variant) for variant in ("gone", "restamped", "resent", None)
    ]
    new_rows = [
        make_int_row("new"),
        make_int_row("restamped", ingestion_id="next"),
        make_int_row("resent", 1),
        make_int_row(None, pos=7, origen=None),
    ]
    diff_df = differences(
        make_df(spark, old_rows, schemas.FINAL), make_df(spark, new_rows, schemas.FINAL)
    )
    assert values(diff_df, "id", "change_type", "changed_columns") == [
        ("gone", "removed", None),
        ("new", "added", None),
        ("resent", "resent", None),
        (None, "changed", "pos,origen"),
    ]


def test_integrity_check_flags_payload_change_with_same_timestamp(spark):
    raw_df = make_df(
        spark,
        [
            make_raw_row("a"),
            make_raw_row("a", -1, valor="0/0"),
            make_raw_row("b", pos="+100"),
            make_raw_row("c", None),
        ],
    )
    int_rows = [
        make_int_row("a", valor="1/1"),
        make_int_row("b"),
        make_int_row("c", None),
    ]
    final_rows = [
        make_int_row("a", valor="0/0"),
        make_int_row("b"),
        make_int_row("c", None, info=None),
    ]
    report_df = check_integrity(
        raw_df,
        make_df(spark, int_rows, schemas.INT),
        make_df(spark, final_rows, schemas.INT),
    )
    assert values(report_df.filter("found > 0"), "check_name", "severity", "found") == [
        ("final_payload_differs", "error", 2),
        ("int_payload_differs", "error", 1),
    ]


def test_genotype_metrics_classify_by_allele_and_deduplicate_calls(spark):
    genotypes = ["0/1", "1/2", "./1", "1", "1|1:30", "02/2", "0/0", "./.", None]
    rows = [
        make_int_row(f"v{i}", valor=genotype, alt="G,T")
        for i, genotype in enumerate(genotypes)
    ]
    rows += [
        make_int_row("v0", -1, valor="1/1", resultado="earlier"),
        make_int_row(".", valor="1/1"),
    ]
    (metrics,) = records(compute_genotype_metrics(make_df(spark, rows, schemas.INT)))
    assert metrics == {
        **{"muestra": "s1", "call_count": 9, "call_rate": 6 / 9},
        **{
            "heterozygous": 2,
            "homozygous": 2,
            "half_calls": 1,
            "haploid": 1,
            "het_hom_ratio": 1.0,
        },
        **{"transitions": 5, "transversions": 2, "ti_tv_ratio": 2.5},
    }


def test_delivery_gaps_count_only_logged_loads(spark):
    weeks_by_site = {"steady": [0, 1, 2, 4], "back": [0, 4], "gone": [0, 1]}
    rows = [
        make_raw_row("a", week, origen=site)
        for site, weeks in weeks_by_site.items()
        for week in weeks
    ]
    rows += [
        make_raw_row("a", origen="gone", fecha_copia=datetime(2099, 1, 1)),
        make_raw_row("a", -70, origen="back"),
    ]
    logs = [
        dict.fromkeys(schemas.LOGS.names) | {"ingestion_id": str(week), "filas_raw": 1}
        for week in weeks_by_site["steady"]
    ]
    logs = [
        run | {"fecha_proceso": monday(int(run["ingestion_id"])) + timedelta(minutes=2)}
        for run in logs
    ]
    gaps_df = find_delivery_gaps(
        make_df(spark, rows), make_df(spark, logs, schemas.LOGS)
    )
    assert values(gaps_df, *gaps_df.columns) == [
        ("back", monday(0).date(), monday(4).date(), 2),
        ("gone", monday(1).date(), None, 2),
    ]


def test_reclassifications_count_every_transition_and_report_ties_as_conflicts(spark):
    histories = {
        "moved": [("c", 0), ("b", 1), ("a", 2), ("z", None)],
        "tied": [("a", 0), ("b", 0)],
    }
    rows = [
        make_int_row(variant, week, resultado=result)
        for variant, versions in histories.items()
        for result, week in versions
    ]
    reclassifications_df = count_reclassifications(make_df(spark, rows, schemas.INT))
    assert values(
        reclassifications_df, "kind", "previous_result", "current_result", "call_count"
    ) == [
        ("conflict", "a", "b", 1),
        ("move", "b", "a", 1),
        ("move", "c", "b", 1),
    ]


def test_batch_preview_has_one_row_per_non_null_key(spark):
    final_rows = [
        make_int_row("same", 1),
        make_int_row("again"),
        make_int_row("edited", qual=1.0),
        make_int_row("other"),
    ]
    final_rows += [make_int_row("later", 2, alt="T"), make_int_row("later")]
    variants = ("same", "again", "edited", "later", "new", "new", "NA")
    batch_df = make_df(
        spark, [make_raw_row(variant) for variant in variants], schemas.BATCH
    )
    preview_df = compare_batch_to_final(
        batch_df, monday(1), make_df(spark, final_rows, schemas.INT)
    )
    assert values(preview_df, "id", "change_type", "changed_columns") == [
        ("again", "resent", None),
        ("edited", "changed", "qual"),
        ("later", "stored_is_later", "alt"),
        ("new", "added", None),
        ("same", "unchanged", None),
    ]
