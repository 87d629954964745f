"""Tests for reading and loading workbook files. The corrupt files and malformed cells are synthetic."""

import os
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import streams
from tallyhouse.jobs import workbooks as jobs
from tallyhouse.schemas import DISTRIBUTORS, PRODUCTS, SHEETS, TRANSACTIONS
from tallyhouse.sources.workbooks import check_sources, read_sheet, unpack_workbooks
from tallyhouse.sources.xlsx import BLOCK_ROWS, unpack
from tallyhouse.storage.warehouse import AUDIT
from tests.support.compare import assert_same_rows, sort_rows, rows_of
from tests.support.tables import (
    NAN,
    make_files_table,
    generate_messy_tables,
    write_input_folder,
)
from tests.support.workbooks import (
    SPREADSHEET_NS,
    RawCellXml,
    make_branch_workbook,
    reference_cells,
    reference_column_name,
    reference_rows,
    make_file_record,
    xlsx,
)

ERROR_CELL = RawCellXml('t="e"><v>#N/A</v>')
SHEETS_BY_TAB = {sheet.tab: sheet for sheet in SHEETS}


def unpack_blocks(spark, *files):
    return unpack_workbooks(spark.createDataFrame(make_files_table(files)))


def column_values(spark, sheet, header, cells, **options):
    content = xlsx(
        {sheet.tab: [["Remark", header], *(["x", cell] for cell in cells)]}, **options
    )
    df = read_sheet(
        unpack_blocks(spark, make_file_record("a.xlsx", content)), sheet
    ).orderBy("sheet_row")
    return [value for (value,) in rows_of(df, reference_column_name(header))]


@pytest.mark.parametrize(
    "sheet, header, cases",
    [
        (
            TRANSACTIONS,
            "Quantity",
            [
                (2.5, 2),
                (3.5, 4),
                (" 2.7 ", 3),
                ("tbc", None),
                (1e12, None),
                (True, None),
            ],
        ),
        (
            TRANSACTIONS,
            "COGS (NGN)",
            [(1e-7, 1e-7), ("-.5e1", -5.0), ("NaN", None), ("1d", None), ("1,5", None)],
        ),
        (
            TRANSACTIONS,
            "Revenue (NGN)",
            [
                (RawCellXml("><f>A1*2</f><v>8</v>"), 8.0),
                (RawCellXml("><f>A1</f>"), None),
                (ERROR_CELL, None),
            ],
        ),
        (
            TRANSACTIONS,
            "Notes",
            [
                (" a\n<b> ", " a\n<b> "),
                (1200, "1200"),
                ("a_x000D_", "a\r"),
                (ERROR_CELL, None),
            ],
        ),
        (
            DISTRIBUTORS,
            "Onboarding Date",
            [(45474.9, date(2024, 7, 1)), ("2024-07-02", date(2024, 7, 2))],
        ),
        (
            DISTRIBUTORS,
            "Onboarding Date",
            [("2024-02-30", None), ("2024-7", None), (1e300, None), (2**31 - 1, None)],
        ),
        (
            DISTRIBUTORS,
            "Is Active",
            [
                (True, True),
                (False, False),
                (-2, True),
                (0.0, False),
                (ERROR_CELL, None),
            ],
        ),
        (
            DISTRIBUTORS,
            "Is Active",
            [("YES", True), (" t\n", True), ("No", False), ("0", False), ("2", None)],
        ),
    ],
)
def test_casts_cells_to_schema_types(spark, sheet, header, cases):
    cells, expected = zip(*cases)
    assert column_values(spark, sheet, header, cells) == list(expected)


def test_shared_strings_concatenate_rich_text_runs_and_skip_phonetic_hints(spark):
    shared_strings = [
        "<t>plain</t>",
        "<r><t>bold</t></r><r><t> and not</t></r><rPh><t>hint</t></rPh>",
    ]
    cells = [
        RawCellXml('t="s"><v>1</v>'),
        RawCellXml('t="s"><v>0</v>'),
        RawCellXml('t="str"><f>A1</f><v>result</v>'),
    ]
    assert column_values(
        spark, TRANSACTIONS, "Notes", cells, shared=shared_strings
    ) == ["bold and not", "plain", "result"]


def test_supports_1904_date_system(spark):
    dates = column_values(
        spark,
        DISTRIBUTORS,
        "Onboarding Date",
        [0],
        settings='<workbookPr date1904="1"/>',
    )
    assert dates == [date(1904, 1, 1)]


def test_uses_leftmost_duplicate_header_and_skips_empty_rows(spark):
    header = ["City", None, " city ", "Distributor_ID"]
    rows = [
        header,
        ["Left", "x", "Right", "d1"],
        [],
        [RawCellXml('s="1">')],
        [None, ERROR_CELL],
    ]
    df = read_sheet(
        unpack_blocks(spark, make_file_record("a.xlsx", xlsx({"Distributors": rows}))),
        DISTRIBUTORS,
    )
    assert rows_of(df, "sheet_row", "distributor_id", "city", "region") == [
        (2, "d1", "Left", None),
        (5, None, None, None),
    ]


def test_all_sheets_round_trip_across_block_boundaries(spark):
    sheets, _ = generate_messy_tables(seed=2)
    sheets[TRANSACTIONS] *= 3
    assert len(sheets[TRANSACTIONS]) > 2 * BLOCK_ROWS
    blocks_df = unpack_blocks(
        spark, make_file_record("a.xlsx", make_branch_workbook(sheets))
    )
    for sheet, rows in sheets.items():
        expected = [
            tuple(None if value in ("", NAN) else value for value in row.values())
            for row in rows
        ]
        assert (
            rows_of(read_sheet(blocks_df, sheet).orderBy("sheet_row"), *sheet.columns)
            == expected
        )


def test_incremental_parsing_of_large_parts_matches_in_memory_parsing(monkeypatch):
    content = make_branch_workbook(generate_messy_tables(seed=2)[0])
    expected = list(unpack(content))
    monkeypatch.setattr("tallyhouse.sources.xlsx.WHOLE_PART_BYTES", 0)
    assert list(unpack(content)) == expected


def test_cell_position_uses_address_and_falls_back_to_order():
    row_xml = '<row><c><v>1</v></c><c r="AB1"><v>2</v></c><c><v>3</v></c></row>'
    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{row_xml}</sheetData></worksheet>'
    _, block = unpack(
        xlsx({"Only": []}, replaced={"xl/worksheets/sheet0.xml": sheet_xml})
    )
    assert {index: cell[1] for index, cell in enumerate(block["header"]) if cell} == {
        0: "1",
        27: "2",
        28: "3",
    }


@pytest.mark.parametrize("wanted", [None, []])
def test_reports_corrupt_files_whether_or_not_cells_are_parsed(spark, wanted):
    tabs = {sheet.tab: [["Header"]] for sheet in SHEETS}
    corrupt_files = {
        "empty": b"",
        "text": b"Upload failed",
        "cut off": xlsx(tabs)[:-200],
        "lost sheet": xlsx(tabs, replaced={"xl/worksheets/sheet3.xml": None}),
        "broken sheet": xlsx(
            tabs, replaced={"xl/worksheets/sheet5.xml": "<worksheet><sheetData>"}
        ),
        "broken texts": xlsx(tabs, replaced={"xl/sharedStrings.xml": "<sst><si>"}),
        "unbound prefix": xlsx(
            tabs, replaced={"xl/worksheets/sheet2.xml": "<x:worksheet/>"}
        ),
        "a letter": xlsx(tabs, replaced={"xl/workbook.xml": "<document/>"}),
    }
    misnamed_tabs = {
        name.replace("Products", "products "): rows for name, rows in tabs.items()
    }
    files = [
        make_file_record(*file)
        for file in {
            **corrupt_files,
            "sound": xlsx(tabs),
            "misnamed": xlsx(misnamed_tabs),
        }.items()
    ]
    issues_df = check_sources(
        unpack_workbooks(spark.createDataFrame(make_files_table(files)), wanted)
    ).drop("error")
    expected = [(name, None, "unreadable") for name in corrupt_files] + [
        ("misnamed", "Products", "missing_sheet")
    ]
    assert_same_rows(rows_of(issues_df), expected)


def test_audit_table_lists_every_unreadable_file(spark, warehouse, tmp_path):
    names = [f"{i}.xlsx" for i in range(130)]
    input_dir = write_input_folder(
        tmp_path / "inputs",
        {},
        files=[make_file_record(name, b"Upload failed") for name in names],
    )
    jobs.read_workbook_distributors(spark, input_dir, warehouse)
    assert_same_rows(
        rows_of(warehouse.read_table(AUDIT, "unreadable_files"), "file_name"),
        list(zip(names)),
    )


def test_malformed_cell_is_null_and_every_job_accepts_the_file(spark, tmp_path):
    bad_cells = [
        RawCellXml('t="s"><v>99</v>'),
        RawCellXml('t="s"><v>-1</v>'),
        RawCellXml('t="what"><v>1</v>'),
    ]
    tabs = {sheet.tab: [["Header"]] for sheet in SHEETS}
    tabs[TRANSACTIONS.tab] = [
        ["Quantity", "Notes", bad_cells[0]],
        *([1, cell] for cell in bad_cells),
    ]
    bad_address_xml = (
        '<row r="x"><c r="?"><v>1</v></c></row><row r="-4"><c><v>2</v></c></row>'
    )
    first_sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{bad_address_xml}</sheetData></worksheet>'
    content = xlsx(
        tabs,
        shared=["<t>last</t>"],
        replaced={"xl/worksheets/sheet0.xml": first_sheet_xml},
    )
    input_dir = write_input_folder(
        tmp_path, {}, files=[make_file_record("a.xlsx", content)]
    )
    assert (
        rows_of(jobs.read_workbook_transactions(spark, input_dir), "quantity", "notes")
        == [(1, None)] * 3
    )
    assert jobs.check_workbook_sheets(spark, input_dir).isEmpty()
    assert (
        sum(
            count
            for (count,) in rows_of(
                jobs.profile_workbook_sheets(spark, input_dir), "row_count"
            )
        )
        == 4
    )
    assert jobs.normalize_headers(spark, input_dir).count() == 6
    assert rows_of(
        streams.stream_workbook_intake(spark, input_dir), "outcome", "landed_rows"
    ) == [("accepted", 3)]


def test_reports_profiles_headers_and_schema_drift_for_irregular_sheets(
    spark, tmp_path
):
    schema_columns = list(PRODUCTS.columns)
    irregular_header = [
        "Product ID",
        None,
        " product_id",
        2024,
        ERROR_CELL,
        "№",
        "Catégorie",
    ]
    files = [
        make_file_record(
            "b.xlsx",
            xlsx(
                {
                    "Blank": [],
                    "Products": [irregular_header, [], [ERROR_CELL], ["p1"], ["p1"]],
                }
            ),
        ),
        make_file_record(
            "a.xlsx",
            xlsx({"Products": [[], schema_columns], "products": [["Ignored"]]}),
            hour=1,
        ),
    ]
    input_dir = write_input_folder(tmp_path, {}, files=files)
    assert sort_rows(rows_of(jobs.profile_workbook_sheets(spark, input_dir))) == [
        ("a.xlsx", "Products", 1, 1, 0),
        ("a.xlsx", "products", 2, 0, 1),
        ("b.xlsx", "Blank", 1, 0, 0),
        ("b.xlsx", "Products", 2, 3, 5),
    ]
    assert sort_rows(
        rows_of(
            jobs.normalize_headers(spark, input_dir).drop("file_name", "sheet_name")
        )
    ) == [
        (1, "Product ID", "product_id", True),
        (3, " product_id", "product_id", False),
        (6, "№", "", False),
        (7, "Catégorie", "catgorie", True),
    ]
    drift = [(column, "missing", 2, "b.xlsx") for column in schema_columns[1:]] + [
        ("product_id", "missing", 1, "a.xlsx")
    ]
    drift += [(column, "extra", 1, "b.xlsx") for column in ("", "catgorie")]
    assert_same_rows(
        rows_of(jobs.workbook_header_drift(spark, input_dir).drop("sheet_name")), drift
    )


@pytest.fixture(scope="module")
def sample_files(large_dir):
    """Return each sample workbook's cells as read by the reference parser, in arrival order."""
    files = pq.read_table(f"{large_dir}/workbooks.parquet").to_pylist()
    files.sort(key=lambda file: (file["received_at"], file["file_name"]))
    return {file["file_name"]: reference_cells(file["content"]) for file in files}


def iter_tabs(sample_files):
    return (
        (name, tab, cells)
        for name, tabs in sample_files.items()
        for tab, cells in (tabs or {}).items()
    )


@pytest.mark.parametrize(
    "job, sheet",
    [
        (jobs.read_workbook_transactions, TRANSACTIONS),
        (jobs.read_workbook_distributors, DISTRIBUTORS),
    ],
)
def test_sample_rows_match_reference_parser(spark, large_dir, sample_files, job, sheet):
    expected = [
        (name, row_number, *row.values())
        for name, tab, cells in iter_tabs(sample_files)
        if tab == sheet.tab
        for row_number, row in reference_rows(cells, sheet).items()
    ]
    assert_same_rows(rows_of(job(spark, large_dir)), expected)


def test_sample_issues_and_profiles_match_reference_parser(
    spark, large_dir, sample_files
):
    expected_issues = [
        (name, None, "unreadable")
        for name, tabs in sample_files.items()
        if tabs is None
    ]
    for name, tabs in sample_files.items():
        expected_issues += [
            (name, tab, "missing_sheet")
            for tab in SHEETS_BY_TAB
            if tabs and tab not in tabs
        ]
    assert_same_rows(
        rows_of(jobs.check_workbook_sheets(spark, large_dir)), expected_issues
    )
    expected_profiles = [
        (
            name,
            tab,
            list(sample_files[name]).index(tab) + 1,
            len(cells.keys() - {1}),
            len(cells.get(1, {})),
        )
        for name, tab, cells in iter_tabs(sample_files)
    ]
    assert_same_rows(
        rows_of(jobs.profile_workbook_sheets(spark, large_dir)), expected_profiles
    )


def test_sample_headers_match_reference_parser(spark, large_dir, sample_files):
    expected_headers = []
    files_by_drift = defaultdict(list)
    for name, tab, cells in iter_tabs(sample_files):
        if tab in SHEETS_BY_TAB:
            seen_columns = set()
            for position, (_, text) in sorted(cells.get(1, {}).items()):
                expected_headers.append(
                    (
                        name,
                        tab,
                        position,
                        text,
                        reference_column_name(text),
                        reference_column_name(text) not in seen_columns | {""},
                    )
                )
                seen_columns.add(reference_column_name(text))
            for column in seen_columns ^ SHEETS_BY_TAB[tab].columns.keys():
                files_by_drift[
                    tab, column, "extra" if column in seen_columns else "missing"
                ].append(name)
    assert_same_rows(
        rows_of(jobs.normalize_headers(spark, large_dir)), expected_headers
    )
    expected_drift = [
        (*drift_key, len(names), names[0])
        for drift_key, names in files_by_drift.items()
    ]
    assert_same_rows(
        rows_of(jobs.workbook_header_drift(spark, large_dir)), expected_drift
    )


def sales_revenue(row: dict) -> Decimal:
    inputs = quantity, price, discount_pct = (
        row["quantity"],
        row["unit_price_ngn"],
        row["discount_pct"],
    )
    if (
        None in inputs
        or (row["transaction_status"] or "").strip().lower() == "returned"
    ):
        return Decimal(0)
    discount = round(quantity * price * discount_pct / 100 * 100) / 100
    return Decimal(round((quantity * price - discount) * 100)) / 100


def test_sample_intake_log_matches_reference_parser(spark, large_dir, sample_files):
    expected = []
    for name, tabs in sample_files.items():
        outcome = (
            "unreadable"
            if tabs is None
            else "accepted" if SHEETS_BY_TAB.keys() <= tabs.keys() else "missing_sheet"
        )
        rows = (
            reference_rows(tabs[TRANSACTIONS.tab], TRANSACTIONS).values()
            if outcome == "accepted"
            else []
        )
        null_distributor_count = sum(row["distributor_id"] is None for row in rows)
        expected.append(
            (
                name,
                outcome,
                len(rows),
                null_distributor_count,
                sum(map(sales_revenue, rows)),
                0,
            )
        )
    assert_same_rows(
        rows_of(streams.stream_workbook_intake(spark, large_dir)), expected
    )
