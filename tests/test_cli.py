"""Tests for the CLI, including that the help text and README list every job."""

import re
from pathlib import Path

import pytest

from clinicmart import jobs
from clinicmart.cli import build_parser, main
from clinicmart.functions.dates import Period
from tests.helpers import assert_matches_spec, at, day


def test_options_are_parsed_by_parameter_type():
    parse = build_parser().parse_args
    reload_args = parse(
        "pay_rolling_reload in --as-of 2025-01-31 --window-days 7 --window-only --output out".split()
    )
    assert (
        reload_args.as_of,
        reload_args.window_days,
        reload_args.window_only,
        reload_args.output,
    ) == (day("2025-01-31"), 7, True, "out")
    feed_args = parse(
        "leaver_feed in --as-of 2025-01-31 --run-time 2025-01-31T06:30 --output out".split()
    )
    assert feed_args.run_time == at("2025-01-31 06:30")
    assert parse(["request_comment_search", "in", "--terms", "a,b"]).terms == ("a", "b")
    date_range = "2023-04-01..2024-03-31"
    assert parse(
        ["medication_links", "in", "--period", date_range]
    ).period == Period.parse(date_range)


def test_stateful_job_requires_output_directory(capsys):
    with pytest.raises(SystemExit):
        main(["leaver_nightly_delivery", "in"])
    assert "required: --output" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


def test_save_writes_result_and_fails_if_path_exists(spark, awkward_tables, tmp_path):
    argv = [
        "average_gestation",
        str(awkward_tables),
        "--save",
        str(tmp_path / "result"),
    ]
    main(argv)
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "result")),
        awkward_tables,
        "average_gestation",
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(argv)


def test_discovered_jobs_match_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    jobs_section = readme.partition("\n## Jobs\n")[2].partition("\n## ")[0]
    assert set(re.findall(r"^\| `(\w+)`", jobs_section, re.MULTILINE)) == set(jobs.JOBS)
