"""Chunked loading: each file is loaded up to the first chunk that contains an invalid line."""

from pyspark.sql import DataFrame

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.functions.sql import with_columns, aliased_columns
from shelfline.operators.joins import null_safe_join, broadcast_if_small
from shelfline.operators.ordered import OrderedGroups
from shelfline.plans.loading.ingest import RAW_COLUMNS, RAW_TABLE, ReconciliationError
from shelfline.sources.delivery import IS_ACCEPTED, parse_lines
from shelfline.sources.scratch import scratch_scope
from shelfline.sources.store import Store

CHUNK_ROWS = 2000
CHUNK_LOG_TABLE = "chunk_log"

# Summing this hash over rows gives an order-independent checksum.
_ROW_HASH = f"cast(xxhash64({', '.join(f'{name} IS NULL, {name}' for name in CATALOGUE_COLUMNS)}) AS decimal(28, 0))"


def load_in_chunks(
    lines: DataFrame, store: Store, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Load each file's leading valid chunks into the raw table and return the stored per-file log.

    All chunks of a run are published atomically, so an interruption never leaves a partial chunk. If the rows stored
    under a file name match the checksum of that file's first lines, the load resumes after them. Otherwise they came
    from a different file with the same name and are replaced.
    """
    with scratch_scope(), store.update() as draft:
        ordered = OrderedGroups.of(
            parse_lines(lines).drop("line_text"), ["file_name"], ["line_no"]
        )
        numbered_df = ordered.with_totals(lines="1").rows
        stored_df = draft.read(RAW_TABLE, numbered_df.select(*RAW_COLUMNS).schema)
        files = (
            lines.select("file_name")
            .distinct()
            .join(_plan_chunked_load(numbered_df, chunk_rows), "file_name", "left")
        )
        plan = broadcast_if_small(
            files.join(
                _compute_file_checksums(stored_df, "stored"), "file_name", "left"
            ).fillna(0, ["source_rows", "rejected_rows", "planned_rows", "stored_rows"])
        )
        planned_df = null_safe_join(numbered_df, plan, ["file_name"]).where(
            "running_lines <= planned_rows"
        )
        checksums = planned_df.groupBy("file_name").agg(
            *aliased_columns(
                planned_hash=f"sum({_ROW_HASH})",
                own_hash=f"sum({_ROW_HASH}) FILTER (WHERE running_lines <= stored_rows)",
            )
        )
        plan = broadcast_if_small(
            with_columns(
                plan.join(checksums, "file_name", "left"),
                resumes="own_hash <=> stored_hash",
            )
        )

        files_to_reload = plan.where("NOT resumes")
        if not files_to_reload.isEmpty():
            draft.replace(
                RAW_TABLE,
                null_safe_join(stored_df, files_to_reload, ["file_name"], "left_anti"),
            )
        pending_df = null_safe_join(numbered_df, plan, ["file_name"]).where(
            "running_lines <= planned_rows AND running_lines > IF(resumes, stored_rows, 0)"
        )
        draft.append(RAW_TABLE, pending_df.select(*RAW_COLUMNS))

        load_stats = plan.join(
            _compute_file_checksums(draft.read(RAW_TABLE), "inserted"),
            "file_name",
            "left",
        ).fillna(0, "inserted_rows")
        report = draft.replace(
            CHUNK_LOG_TABLE,
            with_columns(
                load_stats,
                status="IF(inserted_rows = source_rows, 'complete', 'partial')",
            ),
        )
        mismatches = report.where(
            "inserted_rows <> planned_rows OR NOT inserted_hash <=> planned_hash"
        ).take(1)
        if mismatches:
            raise ReconciliationError(
                f"The raw table does not hold exactly the good chunks of {mismatches[0].file_name}"
            )
    return report.select(
        "file_name",
        "source_rows",
        "rejected_rows",
        "inserted_rows",
        "resume_line_no",
        "status",
    )


def _compute_file_checksums(raw_df: DataFrame, prefix: str) -> DataFrame:
    """Return each file's row count (`<prefix>_rows`) and checksum (`<prefix>_hash`)."""
    return raw_df.groupBy("file_name").agg(
        *aliased_columns(
            **{f"{prefix}_rows": "count(*)", f"{prefix}_hash": f"sum({_ROW_HASH})"}
        )
    )


def _plan_chunked_load(numbered_df: DataFrame, chunk_rows: int) -> DataFrame:
    """Return the source, rejected and loadable row counts and the resume line for each file with data lines."""
    chunks = numbered_df.groupBy(
        "file_name", *aliased_columns(chunk=f"(running_lines - 1) div {chunk_rows}")
    ).agg(
        *aliased_columns(
            line_count="count(*)",
            rejected=f"count_if(NOT {IS_ACCEPTED})",
            first_line_no="min(line_no)",
        )
    )
    return chunks.groupBy("file_name").agg(
        *aliased_columns(
            source_rows="sum(line_count)",
            rejected_rows="sum(rejected)",
            planned_rows=f"coalesce(min(chunk) FILTER (WHERE rejected > 0) * {chunk_rows}, sum(line_count))",
            resume_line_no="min(first_line_no) FILTER (WHERE rejected > 0)",
        )
    )
