"""Ingest a delivery into the raw table and quarantine invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.functions.sql import with_columns, literal, aliased_columns
from shelfline.operators.rows import union_all
from shelfline.session import run_parallel_or_raise
from shelfline.sources.delivery import (
    IS_ACCEPTED,
    IS_DATA_LINE,
    LINE_POSITION_COLUMNS,
    compute_line_offsets,
    with_line_numbers,
    parse_lines,
    parse_text,
)
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Draft, Store

log = logging.getLogger(__name__)

RAW_TABLE = "raw_sales"
REJECTED_TABLE = "rejected_lines"
LOAD_LOG_TABLE = "load_log"

# Each raw row records its source file for lineage.
RAW_COLUMNS = (*CATALOGUE_COLUMNS, "file_name")
REJECTED_COLUMNS = ("file_name", "line_no", "line_text", "reject_reason")
LOAD_LOG_SCHEMA = "file_name string, source_rows bigint, loaded_rows bigint, rejected_rows bigint, mrp_total double, status string"
_UNPARSED_TABLE = "unparsed_lines"
_LOAD_STATUS = "IF(loaded_rows = source_rows, 'complete', 'partial')"


class ReconciliationError(Exception):
    """Raised when the written rows do not reconcile with the source lines. Nothing is published."""


@dataclass(frozen=True)
class LoadTotals:
    """Source, loaded and rejected row counts for a delivery."""

    source_rows: int
    loaded_rows: int
    rejected_rows: int

    @property
    def status(self) -> str:
        return "complete" if self.loaded_rows == self.source_rows else "partial"


def load_delivery(lines: DataFrame, store: Store) -> LoadTotals:
    """Fully refresh the raw table, rejected lines and load log from the output of `scan_delivery`."""
    with scratch_scope(), store.update(from_scratch=True) as draft:
        return append_lines(lines, draft)


def append_lines(lines: DataFrame, draft: Draft) -> LoadTotals:
    """Append a scan's valid lines to the raw table and quarantine the invalid ones.

    Each line is read, parsed and written once, along with its position. Headers can only be identified afterwards,
    and only the few lines that failed to parse are assigned line numbers. The input line count is reconciled against
    the rows read back.
    """
    source_metrics = Observation()
    routed_df = with_columns(
        parse_text(lines.observe(source_metrics, *aliased_columns(lines="count(*)"))),
        target=f"IF({IS_ACCEPTED}, {literal(RAW_TABLE)}, {literal(_UNPARSED_TABLE)})",
        line_text=f"IF({IS_ACCEPTED}, NULL, line_text)",
    )
    parsed_df, unparsed_df = draft.append_routed(
        routed_df,
        "target",
        {
            RAW_TABLE: (*CATALOGUE_COLUMNS, *LINE_POSITION_COLUMNS),
            _UNPARSED_TABLE: (*LINE_POSITION_COLUMNS, "line_text", "reject_reason"),
        },
    ).values()
    draft.drop(_UNPARSED_TABLE)

    line_offsets = compute_line_offsets(union_all([parsed_df, unparsed_df]))
    unparsed_df = with_line_numbers(unparsed_df, line_offsets)
    rejected, non_data_count, parsed_header_count = run_parallel_or_raise(
        draft.store.spark,
        {
            "rejected": lambda: draft.append(
                REJECTED_TABLE,
                unparsed_df.where(IS_DATA_LINE).select(*REJECTED_COLUMNS),
            ),
            "no data": unparsed_df.where(f"NOT ({IS_DATA_LINE})").count,
            "headers": with_line_numbers(parsed_df, line_offsets)
            .where("line_no = 1")
            .count,
        },
    ).values()
    if parsed_header_count:
        # The first line is always a header, even if it parses as a valid listing.
        data_df = with_line_numbers(parsed_df, line_offsets).where("line_no > 1")
        parsed_df = draft.redo_appends(RAW_TABLE, 1, data_df.select(*parsed_df.columns))

    totals = LoadTotals(
        source_metrics.get["lines"] - non_data_count - parsed_header_count,
        **_append_load_log(parsed_df, rejected, draft),
    )
    if totals.loaded_rows + totals.rejected_rows != totals.source_rows:
        raise ReconciliationError(
            f"The stored rows do not add up to the delivered lines: {totals}"
        )
    log.info(
        "Load %s: %d of %d lines", totals.status, totals.loaded_rows, totals.source_rows
    )
    return totals


def read_stored_catalogue(store: Store) -> DataFrame:
    """Read the eleven catalogue columns from the store's raw table."""
    return store.read(RAW_TABLE).select(*CATALOGUE_COLUMNS)


def load_log(store: Store, group: str = "file_name") -> DataFrame:
    """Return loaded and rejected row counts and a control total for each file with data lines.

    For multi-part exports, `group` is a SQL expression over file_name that maps all parts to one name.
    """
    log_df = store.read(LOAD_LOG_TABLE, if_absent=LOAD_LOG_SCHEMA)
    sum_exprs = {
        column: f"sum({column})"
        for column in ("source_rows", "loaded_rows", "rejected_rows", "mrp_total")
    }
    return with_columns(
        log_df.groupBy(*aliased_columns(file_name=group)).agg(
            *aliased_columns(**sum_exprs)
        ),
        status=_LOAD_STATUS,
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Count the lines a load would reject by file and reason, with the first line number of each group."""
    return count_reject_reasons(parse_lines(lines).where(f"NOT {IS_ACCEPTED}"))


def count_reject_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected lines by file and reason, with the first line number of each group."""
    return rejected.groupBy("file_name", "reject_reason").agg(
        *aliased_columns(line_count="count(*)", first_line_no="min(line_no)")
    )


def _append_load_log(
    loaded: DataFrame, rejected: DataFrame, draft: Draft
) -> dict[str, int]:
    """Append one row per file to the load log and return the total loaded_rows and rejected_rows."""
    stored_df = union_all(
        [
            loaded.selectExpr("file_name", "true AS is_loaded", "item_mrp"),
            rejected.selectExpr("file_name", "false AS is_loaded"),
        ]
    )
    file_stats = stored_df.groupBy("file_name").agg(
        *aliased_columns(
            source_rows="count(*)",
            loaded_rows="count_if(is_loaded)",
            rejected_rows="count_if(NOT is_loaded)",
            mrp_total="sum(item_mrp)",
        )
    )
    load_metrics = Observation()
    draft.append(
        LOAD_LOG_TABLE,
        with_columns(file_stats, status=_LOAD_STATUS).observe(
            load_metrics,
            *aliased_columns(
                loaded_rows="coalesce(sum(loaded_rows), 0)",
                rejected_rows="coalesce(sum(rejected_rows), 0)",
            ),
        ),
    )
    return load_metrics.get
