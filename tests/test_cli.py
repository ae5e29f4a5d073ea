import pytest

from rooftally import cli
from tests.tables import read_exported_lines, write_file


def test_every_job_supports_help_flag(capsys):
    parser = cli.build_parser()
    for args in [[], *[[job_name] for job_name in cli.JOBS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--no-single-family" in capsys.readouterr().out


def test_week_argument_is_required():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["withdrawn-listings", "store"])


def test_end_to_end_from_store_creation_to_report_export(spark, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    csv_lines = [
        "date,listing_id,property_id,state",
        "2026-02-20,1,1,VE",
        "2026-02-27,2,2,VE",
    ]
    cli.main(["create-store", store_dir])
    cli.main(
        [
            "weekly-ingest",
            store_dir,
            "--listings",
            write_file(tmp_path / "a.csv", *csv_lines),
        ]
    )
    cli.main(
        [
            "withdrawal-history",
            store_dir,
            "--no-single-family",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert read_exported_lines(tmp_path / "out")[1:] == ["2026-02-27,VE,1,1,100.0"]

    cli.main(
        ["delete-weeks", store_dir, "--table", "listings", "--weeks", "2026-02-27"]
    )
    assert "|2026-02-27|1|1|0|" in capsys.readouterr().out.replace(" ", "")
    cli.main(
        [
            "table-daily-counts",
            store_dir,
            "--save",
            f"{tmp_path}/n.csv",
            "--save-as",
            "csv-file",
        ]
    )
    assert (tmp_path / "n.csv").read_text().splitlines()[1:] == [
        "listings,2026-02-20,1,0"
    ]


def test_invalid_argument_exits_with_error_message(spark, store):
    with pytest.raises(SystemExit, match="YYYY-MM-DD"):
        cli.main(["delete-weeks", store(), "--table", "listings", "--weeks", "Friday"])
