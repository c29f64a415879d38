"""Tests for the command-line interface."""

import pytest

from shelfline.catalog import get_entry_points
from shelfline.cli import main
from shelfline.sources.warehouse import Warehouse
from tests.tables import make_staged_row, write_tables


def test_help_lists_every_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_entry_points())


def test_report_accepts_list_and_numeric_arguments(spark, awkward_dir, capsys):
    main(
        [
            "first_links_per_site",
            awkward_dir,
            "--limit",
            "1",
            "--sites",
            "Pattern",
            "Off",
        ]
    )
    output = capsys.readouterr().out
    assert "Pattern" in output and "Plain" not in output


def test_job_accepts_flags_and_writes_to_out_dir(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, stg_products=[make_staged_row(1, "A")])
    main(
        [
            "sync_date_keys",
            data_dir,
            "--out-dir",
            out_dir,
            "--then-merge",
            "--show",
            "0",
        ]
    )
    assert Warehouse(spark, None, out_dir).read("dim_product").count() == 1
