"""Exports and session settings used to compare each query with its reference SQL."""

from strata.queries.catalog import discover_queries
from tests.odd_tables import make_edge_case_tables, write_export
from tests.support import session_with

# The "odd" export exercises the code paths for large inputs: most keys count as hot, files are split into many
# partitions and automatic broadcast joins are off. The "faulty" export disables ANSI mode and AQE (on by default).
SETTINGS_BY_EXPORT = {
    "given": {},
    "odd": {
        "spark.strata.hotKeyRows": "3",
        "spark.sql.files.maxPartitionBytes": "50000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "faulty": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
    },
    "empty": {},
}


def make_exports(tmp_path_factory, data_root):
    datasets = {
        "odd": make_edge_case_tables(),
        "faulty": make_edge_case_tables(faulty=True, seed=2),
        "empty": {},
    }
    export_dirs = {
        name: write_export(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return export_dirs | {"given": f"{data_root}/sf0.001"}


def run_case(spark, exports, name, export):
    return discover_queries()[name](
        session_with(spark, SETTINGS_BY_EXPORT[export]), exports[export]
    ).toArrow()
