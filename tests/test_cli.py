"""Test the CLI end to end, from arguments to output files."""

import re

import pytest

from stockloom.cli import main
from stockloom.sources.csv_files import export_csv
from tests.helpers import read_exported_rows


@pytest.fixture
def snapshots(small_panel, tmp_path):
    return export_csv(small_panel, str(tmp_path), "snapshots")


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "urgent_skus                    Understocked SKUs" in capsys.readouterr().out


def test_publish_with_custom_service_level(snapshots, tmp_path, capsys):
    main(
        [
            "publish",
            snapshots,
            str(tmp_path / "out"),
            "--service-z",
            "0",
            "--sku-buckets",
            "2",
        ]
    )
    skus = read_exported_rows(*tmp_path.glob("out/releases/*/exports/dim_sku_summary"))
    assert [float(row["safety_stock"]) for row in skus] == [0] * 7
    assert "fct_weekly_trend_national" in capsys.readouterr().out


def test_truncated_input_is_rejected_or_rolled_back(
    small_panel, snapshots, tmp_path, capsys
):
    truncated_path = export_csv(small_panel.limit(5), str(tmp_path), "short")
    out_dir = str(tmp_path / "out")
    facts_path = f"{out_dir}/dashboard/fct_inventory_weekly.csv"
    main(["publish", snapshots, out_dir, "--by-week"])
    with pytest.raises(SystemExit, match="Refused 5 rows: 19 rows fewer than before"):
        main(["publish", truncated_path, out_dir, "--max-lost-share", "0.5"])
    main(["publish", truncated_path, out_dir, "--dashboard"])
    assert len(read_exported_rows(facts_path)) == 5

    for command in (
        "releases --restore 1 --changes-since 2 --keep 1",
        "recover",
        "dashboard",
    ):
        main([*command.split(), out_dir])
        assert len(read_exported_rows(facts_path)) == 24
    stdout = capsys.readouterr().out
    assert re.findall(r"(\d+) rows up to", stdout) == ["24", "5", "24"]
    assert re.search(r"fct_inventory_weekly *\|added *\|NULL *\|19 ", stdout)
    rejected_and_truncated_releases = re.findall(
        r"/releases/(\d+)-", stdout.split("No longer needed:")[1]
    )
    assert rejected_and_truncated_releases == ["000002"] * 2

    for release_args in ([], ["--release", "2"]):
        main(
            [
                "sql",
                out_dir,
                "SELECT count(*) || ' snapshots' AS n FROM stg_inventory",
                *release_args,
            ]
        )
    assert re.findall(r"(\d+) snapshots", capsys.readouterr().out) == ["24", "5"]


def test_close_refreshes_dashboard(spark, snapshots, awkward_dir, tmp_path):
    out_dir = str(tmp_path / "out")
    main(["publish", snapshots, out_dir, "--dashboard"])
    main(["close", awkward_dir, snapshots, out_dir])
    fact_rows = read_exported_rows(f"{out_dir}/dashboard/fct_inventory_weekly.csv")
    assert len(fact_rows) == spark.table("stg_inventory").count() > 24


def test_admit_rejects_duplicate_batch(spark, snapshots, tmp_path):
    command = ["admit", snapshots, str(tmp_path / "out")]
    main(command)
    with pytest.raises(SystemExit, match="24 repeated SKU-weeks"):
        main(command)
    assert spark.table("stg_inventory").count() == 24


def test_load_reports_loaded_and_quarantined_counts(snapshots, tmp_path, capsys):
    main(["load", snapshots, str(tmp_path / "out")])
    assert "24 snapshots loaded, 0 lines quarantined" in capsys.readouterr().out


def test_query_writes_result_and_fails_if_path_exists(spark, awkward_dir, tmp_path):
    command = [
        "query",
        "stock_status_summary",
        awkward_dir,
        "--out",
        str(tmp_path / "out"),
    ]
    main(command)
    assert spark.read.parquet(command[-1]).count() == 3
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_stream_processes_landing_directory(spark, small_panel, tmp_path):
    small_panel.write.parquet(str(tmp_path / "landing" / "inventory_weekly"))
    main(["stream", "weekly-trend", str(tmp_path / "landing"), str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out" / "weekly_trend")).count() == 4
