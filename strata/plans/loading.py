"""Load rows into RAW, the append-only history table.

Each file is parsed and staged once, as a draft. The draft is committed only after validation, so the
rows appended to RAW are exactly the rows that were validated.
"""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import date_of
from strata.operators.multiset import surplus
from strata.operators.validation import (
    LOADED,
    RECORD_ERROR_FLAGS,
    parse_records,
    validate_files,
    record_outcome,
)
from strata.schemas import CALL, COPY_TIME, LINEAGE
from strata.session import checkpoint, checkpoint_and_measure, run_in_parallel
from strata.sources.deliveries import (
    Delivery,
    ValidationResult,
    to_validation_tables,
    precheck_files,
)
from strata.sources.history import (
    corrupt_record_metrics,
    read_history,
    require_no_corrupt_records,
)
from strata.sources.store import Store
from strata.sources.table import Draft, retry_on_conflict


@dataclass(frozen=True)
class StagedLoad:
    """Weekly files staged as a draft for RAW, with one partition and one validation result per file."""

    verdicts: dict[Delivery, ValidationResult]
    draft: Draft

    @property
    def accepted(self) -> list[Delivery]:
        return [
            delivery
            for delivery, result in self.verdicts.items()
            if result.fault is None
        ]

    def rows(self, deliveries: Collection[Delivery]) -> Draft:
        """Return the staged rows of the given files as text, with their copy time and lineage."""
        selected = set(deliveries)
        return self.draft.only(
            *(
                delivery_id
                for delivery_id, delivery in enumerate(self.verdicts)
                if delivery in selected
            )
        )


@dataclass(frozen=True)
class ResumedLoad:
    loaded: int
    skipped: int


def read_and_validate(store: Store, deliveries: Sequence[Delivery]) -> StagedLoad:
    """Parse files in one pass, each using its own header, then stage and validate them without committing to RAW."""
    headers, records = to_validation_tables(store.spark, deliveries)
    rows = parse_records(headers, records).withColumnRenamed("fetched_at", COPY_TIME)
    draft = store.raw.write(
        rows,
        F.col("delivery_id"),
        extra=[*LINEAGE, "delivery_id", *RECORD_ERROR_FLAGS],
        clustered=True,
    )
    results = {
        row.delivery_id: ValidationResult(
            row.fault, row.error, row.row_count, row.has_bad_number
        )
        for row in validate_files(headers, draft.read()).collect()
    }
    return StagedLoad(
        {
            delivery: results[delivery_id]
            for delivery_id, delivery in enumerate(deliveries)
        },
        draft,
    )


def load_files(
    store: Store, deliveries: Iterable[Delivery]
) -> dict[Delivery, ValidationResult]:
    """Append every row of the weekly files that pass validation; invalid files are rejected entirely."""
    store.require()
    readable, rejected = precheck_files(store.spark, deliveries)
    staged = read_and_validate(store, readable)
    if staged.accepted:
        store.raw.append(staged.rows(staged.accepted))
    return rejected | staged.verdicts


def load_valid_records(
    store: Store, headers: DataFrame, records: DataFrame
) -> DataFrame:
    """Validate records individually instead of rejecting whole files, and return each record's outcome.

    Valid records go to RAW. Invalid ones are quarantined in `store.rejected_records` with their original text.
    The inputs are described in `strata.operators.validation`; `to_validation_tables` builds them from files.
    """
    store.require()
    is_valid = F.col("outcome") == LOADED
    validated = checkpoint(
        parse_records(headers, records)
        .withColumn("outcome", record_outcome())
        .withColumn("record_text", F.when(~is_valid, F.col("record_text")))
    )
    valid_records = validated.filter(is_valid).withColumnRenamed(
        "fetched_at", COPY_TIME
    )
    rejected, accepted = run_in_parallel(
        store.spark,
        lambda: store.rejected_records.write(validated.filter(~is_valid)),
        lambda: store.raw.write(valid_records, extra=LINEAGE, clustered=True),
    )
    store.rejected_records.append(rejected)
    store.raw.append(accepted)
    return validated.select("record_id", "delivery_id", "outcome")


def load_history(store: Store, path: str) -> int:
    """Append a historical file, or a folder of such files, and return the number of rows.

    Rows keep their own copy times and are neither validated nor deduplicated, and no run is logged.
    Any corrupt record raises `RefusedFileError` and nothing is loaded.
    """
    store.require()
    draft = store.raw.write(read_history(store.spark, path), **corrupt_record_metrics())
    require_no_corrupt_records(path, draft.measured)
    return store.raw.append(draft).row_count


def resume_history(store: Store, path: str) -> ResumedLoad:
    """Append only the rows of a historical file that are missing from RAW, counting duplicates separately.

    Reads only the RAW partitions for dates that occur in the file. The operation is idempotent.
    """
    store.require()
    rows, metrics = checkpoint_and_measure(
        read_history(store.spark, path),
        row_count=F.count("*"),
        days=F.collect_set(date_of()),
        **corrupt_record_metrics()
    )
    require_no_corrupt_records(path, metrics)

    def attempt() -> int:
        base = store.raw.snapshot()
        existing_rows = store.raw.read(base, {*metrics["days"], None})
        return store.raw.append(
            surplus(rows.select(*CALL), existing_rows), base=base
        ).row_count

    loaded_count = retry_on_conflict(attempt)
    return ResumedLoad(loaded_count, skipped=metrics["row_count"] - loaded_count)
