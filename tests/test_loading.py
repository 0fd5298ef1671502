"""Tests for CSV ingestion. All malformed lines are synthetic test data."""

import csv
import gzip
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfline.catalogue import CATALOGUE_COLUMNS
from shelfline.plans.loading import ingest
from shelfline.plans.loading.chunks import load_in_chunks
from shelfline.plans.loading.headers import check_headers
from shelfline.plans.loading.ingest import (
    RAW_TABLE,
    REJECTED_TABLE,
    LoadTotals,
    load_delivery,
    read_stored_catalogue,
)
from shelfline.plans.loading.partial import replace_outlets
from shelfline.plans.loading.refresh import full_refresh
from shelfline.plans.loading.study import profile_folder
from shelfline.sources import scratch
from shelfline.sources.delivery import (
    MISSING_TOKENS,
    DeliveryError,
    parse_lines,
    parse_text,
    read_delivery,
    scan_delivery,
)
from shelfline.sources.store import Store, open_store
from tests.awkward import MALFORMED_LINES, VALID_EDGE_CASE_LINES
from tests.helpers import (
    HEADER,
    collect_by_key,
    csv_line,
    make_input_df,
    listing,
    make_numbered_lines,
    collect_records,
    collect_sorted_tuples,
    write_files,
)

FIELD_TEXT = st.text("ab ,\"\\'é\t", min_size=1).filter(
    lambda text: text not in MISSING_TOKENS
)
VALID_CSV_LINES = [
    HEADER,
    csv_line("I1", "O1", item_mrp=50.0, item_visibility=0.2, item_fat_content="LF"),
    csv_line(
        "I2",
        "O1",
        item_mrp=150.0,
        item_visibility=0.0,
        item_fat_content="reg",
        item_weight="NA",
    ),
    csv_line("I2", "O2", item_mrp=200.0, item_visibility=0.4, outlet_size=""),
]


def create_lines_df(spark, **files):
    return make_input_df(spark, make_numbered_lines(files), "catalog_lines")


def create_unsplit_scan_df(spark, **files):
    """Build a scan DataFrame as if each file had been read as a single input split."""
    return create_lines_df(spark, **files).selectExpr(
        "file_name", "0L AS piece", "line_no + 40 AS place", "line_text"
    )


@given(
    rows=st.lists(
        st.builds(
            listing,
            FIELD_TEXT,
            item_type=FIELD_TEXT,
            outlet_type=FIELD_TEXT | st.none(),
            item_mrp=st.floats(allow_nan=False, allow_infinity=False) | st.none(),
        ),
        min_size=10,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip_preserves_rows(spark, rows, quoting):
    buffer = io.StringIO()
    csv.DictWriter(buffer, CATALOGUE_COLUMNS, quoting=quoting).writerows(rows)
    parsed_df = parse_lines(
        create_lines_df(spark, f=[HEADER, *buffer.getvalue().split("\r\n")])
    )
    assert (
        collect_records(
            parsed_df.where("reject_reason IS NULL")
            .orderBy("line_no")
            .select(*CATALOGUE_COLUMNS)
        )
        == rows
    )


def test_parser_rejects_malformed_lines_and_accepts_valid_edge_cases(spark):
    parsed_df = parse_lines(
        create_lines_df(
            spark, bad=[HEADER, *MALFORMED_LINES], good=[HEADER, *VALID_EDGE_CASE_LINES]
        )
    )
    outcomes = parsed_df.selectExpr(
        "file_name", "reject_reason IS NULL AS accepted"
    ).groupBy("file_name", "accepted")
    assert collect_sorted_tuples(outcomes.count()) == [
        ("bad", False, len(MALFORMED_LINES)),
        ("good", True, len(VALID_EDGE_CASE_LINES) - 1),
    ]


def test_line_numbers_continue_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    files = {
        "long.csv": ["" if n % 7 == 0 else f"line {n}" for n in range(2000)],
        "sub/a b+é%.csv": ["x", "y"],
    }
    lines_df = read_delivery(session, write_files(tmp_path / "in box", files))
    assert collect_records(
        lines_df.orderBy("file_name", "line_no")
    ) == make_numbered_lines(files)


def test_loads_multi_split_file_without_materializing_line_text(
    spark, tmp_path, monkeypatch
):
    materialized_columns = []
    materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    data_lines = [
        "bad" if n % 250 == 0 else "" if n % 7 == 0 else csv_line(f"I{n}")
        for n in range(2, 1000)
    ]
    folder = write_files(
        tmp_path / "in",
        {
            "long.csv": [HEADER, *data_lines],
            "bare.csv": [csv_line("title"), csv_line()],
        },
    )
    store = open_store(session, str(tmp_path), "raw")
    valid_ids = sorted(
        line.split(",")[0] for line in [*data_lines, csv_line()] if "," in line
    )
    assert load_delivery(scan_delivery(session, folder), store) == LoadTotals(
        len(valid_ids) + 3, len(valid_ids), 3
    )
    assert [
        item
        for item, in collect_sorted_tuples(
            read_stored_catalogue(store), "item_identifier"
        )
    ] == valid_ids
    assert collect_sorted_tuples(store.read(REJECTED_TABLE), "line_no") == [
        (250,),
        (500,),
        (750,),
    ]
    assert materialized_columns == ["file_name", "piece", "shift"]


def test_scan_reports_hidden_data_files_and_ignores_marker_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.csv": VALID_CSV_LINES, "_SUCCESS": [], ".gone.csv.crc": []}
    )
    assert read_delivery(spark, folder).count() == len(VALID_CSV_LINES)
    write_files(
        tmp_path / "in",
        {"_b.csv": VALID_CSV_LINES, "north/east/.c.csv": VALID_CSV_LINES},
    )
    with pytest.raises(DeliveryError, match=r": _b.csv, north/east/.c.csv$"):
        scan_delivery(spark, folder)


def test_load_handles_crlf_line_endings_and_bom(spark, tmp_path, store):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(
        f"\ufeff{HEADER}\r\n{csv_line()}\r\n\r\n{csv_line()}".encode()
    )
    assert (
        load_delivery(scan_delivery(spark, str(tmp_path / "in")), store).status
        == "complete"
    )
    assert collect_records(read_stored_catalogue(store)) == [listing(), listing()]


def test_reads_gzip_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress("\n".join(VALID_CSV_LINES).encode())
    )
    assert collect_records(
        read_delivery(spark, str(tmp_path)).orderBy("line_no")
    ) == make_numbered_lines({"a.csv.gz": VALID_CSV_LINES})


def test_load_overwrites_previous_data_and_quarantines_malformed_lines(spark, store):
    load_delivery(
        create_unsplit_scan_df(spark, old=[HEADER, csv_line("old"), "bad"]), store
    )
    totals = load_delivery(
        create_unsplit_scan_df(
            spark, a=[HEADER, csv_line(), "1,2", csv_line()], b=[HEADER]
        ),
        store,
    )
    assert (totals, totals.status) == (
        LoadTotals(source_rows=3, loaded_rows=2, rejected_rows=1),
        "partial",
    )
    assert collect_records(read_stored_catalogue(store)) == [listing(), listing()]
    assert collect_sorted_tuples(store.read(REJECTED_TABLE)) == [
        ("a", 3, "1,2", "wrong field count")
    ]


def test_interrupted_load_preserves_existing_rows_and_retry_loads_once(
    spark, store, stopped
):
    load_delivery(create_unsplit_scan_df(spark, a=[HEADER, csv_line("old")]), store)
    delivery_df = create_unsplit_scan_df(spark, a=[HEADER, csv_line("new")])
    with stopped():
        load_delivery(delivery_df, store)
    assert collect_records(read_stored_catalogue(store)) == [listing("old")]
    load_delivery(delivery_df, store)
    assert collect_records(read_stored_catalogue(store)) == [listing("new")]


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, store):
    # System.setProperty returns the previous value, so only the first task attempt fails.
    is_first_attempt = "java_method('java.lang.System', 'setProperty', 'shelfline.test.attempted', 'yes') = 'null'"
    lines_df = spark.range(1, 1002, numPartitions=2).selectExpr(
        "'a.csv' AS file_name",
        "0L AS piece",
        "id AS place",
        f"IF(id = 900 AND {is_first_attempt}, raise_error('lost'), '{csv_line()}') AS line_text",
    )
    assert load_delivery(lines_df, store) == LoadTotals(
        source_rows=1000, loaded_rows=1000, rejected_rows=0
    )
    assert read_stored_catalogue(store).count() == 1000
    assert not spark.range(1).selectExpr(is_first_attempt).first()[0]


def test_load_is_not_published_when_reconciliation_fails(spark, store, monkeypatch):
    monkeypatch.setattr(
        ingest, "parse_text", lambda lines_df: parse_text(lines_df).where("place <> 43")
    )
    with pytest.raises(ingest.ReconciliationError):
        load_delivery(create_unsplit_scan_df(spark, a=VALID_CSV_LINES), store)
    assert RAW_TABLE not in store.snapshot()


def test_chunked_load_stops_and_resumes_at_first_invalid_chunk(
    either_session, tmp_path, stopped
):
    store = open_store(either_session, str(tmp_path), "raw")
    valid_lines = [csv_line(f"I{i}") for i in range(10)]

    def load(seventh_line):
        lines_df = create_lines_df(
            either_session,
            a=[
                HEADER,
                *valid_lines[:2],
                "",
                *valid_lines[2:6],
                seventh_line,
                *valid_lines[7:],
            ],
            b=[HEADER],
        )
        return collect_sorted_tuples(load_in_chunks(lines_df, store, chunk_rows=4))

    assert (
        load("bad")
        == load("bad")
        == [("a", 10, 1, 4, 7, "partial"), ("b", 0, 0, 0, None, "complete")]
    )
    with stopped():
        load(valid_lines[6])
    assert store.read(RAW_TABLE).count() == 4
    assert load(valid_lines[6])[0] == ("a", 10, 0, 10, None, "complete")
    assert collect_sorted_tuples(store.read(RAW_TABLE), "item_identifier") == [
        (f"I{i}",) for i in range(10)
    ]


def test_chunked_load_replaces_rows_when_file_name_is_reused(spark, store):
    load_in_chunks(
        create_lines_df(
            spark,
            daily=[HEADER, *map(csv_line, ["A1", "A2"])],
            other=[HEADER, csv_line("X")],
        ),
        store,
    )
    for items in (["B1", "B2", "B3"], []):
        report_df = load_in_chunks(
            create_lines_df(spark, daily=[HEADER, *map(csv_line, items)]), store
        )
        assert collect_sorted_tuples(report_df) == [
            ("daily", len(items), 0, len(items), None, "complete")
        ]
        assert collect_sorted_tuples(store.read(RAW_TABLE), "item_identifier") == [
            (item,) for item in [*items, "X"]
        ]


def test_profile_folder_handles_arbitrary_schemas(spark, tmp_path):
    sales_lines = [
        f"Item_Outlet_Sales,{HEADER}",
        f"10,{csv_line()}",
        f"30,{csv_line()}",
    ]
    report_store = Store(spark, str(tmp_path / "report"))
    profile_folder(
        spark,
        write_files(tmp_path / "sales", {"sales.csv": sales_lines}),
        report_store.path,
    )
    assert collect_sorted_tuples(
        report_store.read("headline"), "row_count", "sales_mean"
    ) == [(2, 20.0)]
    assert collect_sorted_tuples(report_store.read("reject_reasons")) == [
        ("sales.csv", "wrong field count", 2, 2)
    ]

    files = {
        "a.csv": ['\ufeff"N", Note,', "1,x,", "4,7,NA", "2,x,", "9,,", "1,2", '1,"x,'],
        "open.csv": ['"n', "1"],
    }
    assert collect_sorted_tuples(
        profile_folder(spark, write_files(tmp_path / "other", files), report_store.path)
    ) == [
        ("a.csv", 1, "n", 4, 2, 0, 4, 4, "number", 1.0, 3.0, 9.0),
        ("a.csv", 2, " note", 4, 2, 1, 1, 2, "text", 7.0, 7.0, 7.0),
        ("a.csv", 3, "", 4, 2, 4, 0, 0, "empty", None, None, None),
    ]
    assert set(report_store.snapshot().tables) == {
        "column_profiles",
        "header_check",
        REJECTED_TABLE,
        "reject_reasons",
    }


def test_validates_headers_against_expected_columns(spark):
    columns = list(CATALOGUE_COLUMNS)
    report_df = check_headers(
        create_lines_df(
            spark,
            shouting=["\ufeff" + ",".join(f'"{column.upper()}"' for column in columns)],
            swapped=[",".join([columns[1], columns[0], *columns[2:]])],
            twice=[f"{HEADER},ITEM_MRP"],
            renamed=[HEADER.replace("item_mrp", '"price, net"')],
            blank=[""],
        )
    )
    assert collect_sorted_tuples(report_df) == [
        ("blank", 0, columns, [], "different"),
        ("renamed", 11, ["item_mrp"], ["price, net"], "different"),
        ("shouting", 11, [], [], "ok"),
        ("swapped", 11, [], [], "reordered"),
        ("twice", 12, [], [], "collision"),
    ]


def test_replace_outlets_is_atomic_and_idempotent(spark, store, stopped):
    load_delivery(
        create_unsplit_scan_df(spark, a=[*VALID_CSV_LINES, csv_line("I3", "")]), store
    )
    original_rows = collect_sorted_tuples(read_stored_catalogue(store))
    delivery_df = create_lines_df(
        spark,
        b=[
            HEADER,
            csv_line("I9", "O1"),
            csv_line("I9", "O3"),
            csv_line("I9", "NA"),
            "bad",
        ],
    )
    with stopped():
        replace_outlets(delivery_df, store)
    assert collect_sorted_tuples(read_stored_catalogue(store)) == original_rows

    assert collect_sorted_tuples(replace_outlets(delivery_df, store)) == [
        ("O1", 2, 1, 1, "replaced"),
        ("O2", 1, 1, 1, "kept"),
        ("O3", 0, 1, 1, "added"),
        (None, 1, 1, 1, "kept"),
    ]
    updated_rows = collect_sorted_tuples(read_stored_catalogue(store))
    replace_outlets(delivery_df, store)
    assert collect_sorted_tuples(read_stored_catalogue(store)) == updated_rows
    assert collect_sorted_tuples(store.read(REJECTED_TABLE), "reject_reason") == [
        ("no outlet",),
        ("wrong field count",),
    ]


def test_full_refresh_recovers_from_interruption_and_preserves_marts_on_gate_failure(
    spark, tmp_path, stopped
):
    warehouse = str(tmp_path / "warehouse")
    delivery_folder = write_files(
        tmp_path / "good", {"a.csv": VALID_CSV_LINES, "b.csv": [HEADER, "bad"]}
    )
    with stopped(after_versions=2):
        full_refresh(spark, delivery_folder, warehouse)
    assert collect_records(
        full_refresh(spark, delivery_folder, warehouse, as_of_year=2030)
    ) == [
        {
            "loaded_rows": 3,
            "rejected_rows": 1,
            "gate_passed": True,
            "fact_rows": 3,
            "failed_tests": 0,
            "total_skus": 2,
            "total_outlets": 2,
            "total_potential": 135.0,
            "pct_premium": 66.7,
            "pct_budget": 33.3,
            "total_categories": 1,
        }
    ]
    clean_store, mart_store, report_store = (
        open_store(spark, warehouse, name) for name in ("clean", "marts", "reports")
    )
    assert collect_sorted_tuples(mart_store.read("dim_outlet"), "outlet_age_years") == [
        (30,),
        (30,),
    ]
    assert report_store.read("test_report").count() == 52

    published_versions = clean_store.snapshot().version, mart_store.snapshot().version
    invalid_folder = write_files(
        tmp_path / "refused",
        {"a.csv": [*VALID_CSV_LINES, csv_line(item_fat_content="Lite")]},
    )
    assert collect_sorted_tuples(full_refresh(spark, invalid_folder, warehouse)) == [
        (4, 0, False, *[None] * 8)
    ]
    assert (
        clean_store.snapshot().version,
        mart_store.snapshot().version,
    ) == published_versions
    assert (
        collect_by_key(report_store.read("gate_report"), "check_name")["fat_values"][
            "violations"
        ]
        == 1
    )
