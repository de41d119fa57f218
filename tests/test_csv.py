"""Test reading and writing CSV. The malformed lines are synthetic."""

import os

import pytest

from stockloom.operators import raw_lines
from stockloom.plans import ingest
from stockloom.schemas import PANEL
from stockloom.sources.csv_files import export_csv, read_inventory_csv
from stockloom.sources.store import TableStore
from tests.helpers import (
    HEADER,
    csv_line,
    read_exported_rows,
    history,
    make_panel,
    collect_sorted,
    table,
    week,
)

EDGE_CASE_NAMES = [
    'a "quoted", name',
    " padded ",
    " ",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    "#1",
    "null",
    "\\N",
    "tab\t",
    "Ø12 µm 已核对 🧪",
    "long, " * 2_000,
    None,
]


def test_round_trip_preserves_all_values(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, 1.2345678901234567e22, -0.5, None] * 3
    panel_df = make_panel(
        spark,
        history(
            "S",
            range(len(EDGE_CASE_NAMES)),
            sku_name=EDGE_CASE_NAMES,
            qty_used=numbers,
            supplier_id=2**63 - 1,
        ),
    )
    path = export_csv(
        panel_df.orderBy("week_start_date"), str(tmp_path), "panel", single_file=True
    )
    assert collect_sorted(read_inventory_csv(spark, path)) == collect_sorted(panel_df)
    assert [
        row["sku_name"] or None for row in read_exported_rows(path)
    ] == EDGE_CASE_NAMES


@pytest.mark.parametrize("single_file", [False, True])
def test_round_trip_preserves_line_breaks_in_quoted_fields(
    spark, tmp_path, single_file
):
    names = [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "end\r",
        '"\n"',
        f"\n{HEADER}\n\n",
        *EDGE_CASE_NAMES,
    ]
    panel_df = make_panel(spark, history("S", sku_name=names)).repartition(3)
    path = export_csv(panel_df, str(tmp_path), "panel", single_file)
    for infer_schema in (False, True):
        assert collect_sorted(
            read_inventory_csv(spark, path, infer_schema, multiline=True)
        ) == collect_sorted(panel_df)
    assert {row["sku_name"] or None for row in read_exported_rows(path)} == set(names)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_inventory_csv(spark, path).collect()


def test_multiline_reader_accepts_crlf_line_endings(spark, tmp_path):
    lines = [
        HEADER,
        csv_line(sku_name='"a\nb"', expiry_date=week(9)),
        csv_line(sku_id="T"),
        "",
    ]
    (tmp_path / "panel.csv").write_bytes("\r\n".join(lines).encode())
    panel_df = read_inventory_csv(spark, str(tmp_path), multiline=True)
    assert collect_sorted(panel_df, "sku_name", "expiry_date") == [
        (None, None),
        ("a\nb", str(week(9))),
    ]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "content",
    [
        [HEADER, csv_line(week_start_date="week 3")],
        [HEADER, csv_line(week_start_date="")],
        [HEADER, csv_line(qty_used="n/a")],
        [HEADER, csv_line() + ",extra"],
        [HEADER.replace("qty_received,qty_used", "qty_used,qty_received"), csv_line()],
    ],
    ids=["bad week", "no week", "bad number", "extra field", "swapped columns"],
)
def test_strict_reader_fails_on_malformed_file(spark, tmp_path, content, multiline):
    (tmp_path / "panel.csv").write_text("\n".join(content))
    with pytest.raises(Exception, match="Unreadable week_start_date|FAILED_READ_FILE"):
        read_inventory_csv(spark, str(tmp_path), multiline=multiline).collect()


def test_schema_inference_allows_extra_and_reordered_columns(spark, tmp_path):
    lines = [
        "remark," + HEADER,
        "ok," + csv_line(sku_id="007", qty_used=3, expiry_date=week(9)),
    ]
    reordered_lines = [",".join(line.split(",")[::-1]) for line in lines]
    (tmp_path / "panel.csv").write_text("\n".join(reordered_lines))
    panel_df = read_inventory_csv(spark, str(tmp_path), infer=True)
    assert panel_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in PANEL
    ]
    assert collect_sorted(panel_df, "sku_id", "qty_used", "expiry_date") == [
        ("007", 3, str(week(9)))
    ]


def test_validate_lines_assigns_first_matching_verdict(spark):
    lines_by_verdict = {
        "skipped": [None, "", "   ", HEADER],
        "bad_shape": [
            "\t",
            "end of report",
            csv_line() + ",",
            csv_line()[:-1],
            csv_line(sku_name='"unclosed', sku_id=""),
            csv_line(sku_name='3/4" bolt'),
            csv_line(sku_name='"a" b'),
            csv_line(sku_name=' "a"'),
        ],
        "bad_key": [
            HEADER.upper(),
            csv_line(sku_id='""', qty_used="n/a"),
            csv_line(week_start_date="2025-02-30"),
        ],
        "bad_number": [
            *(
                csv_line(qty_used=text)
                for text in ["1e3", "+1", " 1", "1.", ".5", '"1,5"', "NaN", "٣"]
            ),
            csv_line(supplier_id="1.0"),
            csv_line(min_order_qty=2**63),
        ],
        "good": [
            csv_line(supplier_id=-(2**63), qty_used='"-007.50"', min_order_qty='""'),
            csv_line(sku_id=" ", expiry_date="see label"),
            csv_line(sku_name='"' + 'x"",\\' * 50_000 + '"'),
        ],
    }
    expected = [
        (line, verdict) for verdict, lines in lines_by_verdict.items() for line in lines
    ]
    lines = [
        {"line_id": line_id, "line_text": line}
        for line_id, (line, _) in enumerate(expected)
    ]
    validated_df = raw_lines.validate_lines(table(spark, "inventory_csv_lines", lines))
    rows = validated_df.orderBy("line_id").collect()
    assert [(row.line_text, row.verdict) for row in rows] == expected
    assert (rows[-3].qty_used, rows[-1].sku_name) == (-7.5, 'x",\\' * 50_000)


def test_load_keeps_last_valid_line_per_key_from_latest_file(spark, tmp_path):
    lines_by_file = {
        "b.csv": [HEADER, csv_line(qty_used=1), csv_line(sku_id="T", qty_used=2)],
        "a.csv": [
            HEADER,
            csv_line(qty_used=3),
            csv_line(qty_used=4),
            csv_line(qty_used="x"),
        ],
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for mtime, (name, lines) in enumerate(lines_by_file.items(), start=1):
        (landing_dir / name).write_text("\r\n".join(lines))
        os.utime(landing_dir / name, (mtime, mtime))
    store = TableStore(spark, str(tmp_path / "tables"))
    loaded_df = ingest.load_files(str(landing_dir), store)
    assert collect_sorted(loaded_df, "sku_id", "qty_used", "line_id") == [
        ("S", 4, 6),
        ("T", 2, 3),
    ]
    assert collect_sorted(store.read(ingest.QUARANTINE_TABLE)) == [
        (7, "a.csv", csv_line(qty_used="x"), "bad_number")
    ]
