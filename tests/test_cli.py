"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from claimrisk.cli import COMMANDS, main
from claimrisk.queries.catalog import all_queries
from claimrisk.sources.tables import open_table
from claimrisk.sources.versions import get_current_version


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: claimrisk {command}" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("document", "names"), [("README.md", COMMANDS), ("docs/queries.md", all_queries())]
)
def test_every_command_and_query_is_documented(document, names):
    text = (Path(__file__).parent.parent / document).read_text()
    assert [name for name in names if f"`{name}`" not in text] == []


def test_score_accepts_rule_options_and_locate_prints_output_path(
    spark, small_data, tmp_path, capsys
):
    claims_path = f"{small_data}/claims.parquet"
    assert (
        main(
            [
                "--show",
                "0",
                "score",
                claims_path,
                str(tmp_path),
                "--review-quantile",
                "0.97",
            ]
        )
        == 0
    )
    version = get_current_version(spark, str(tmp_path))
    assert version.notes["report"]["flagged_pct"] == pytest.approx(3, abs=0.5)
    assert main(["locate", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{version.path}\n"


def test_query_prints_and_writes_result(spark, small_data, tmp_path, capsys):
    assert (
        main(["query", "correlation_matrix", small_data, "--output", str(tmp_path)])
        == 0
    )
    assert "submission_count" in capsys.readouterr().out
    assert open_table(spark, str(tmp_path)).count() == 3


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["dashboards", f"{tmp_path}/absent", f"{tmp_path}/output"]) == 1
    assert (
        capsys.readouterr().err
        == f"claimrisk dashboards: No table or finished output at {tmp_path}/absent\n"
    )
