"""Tests for CSV ingestion and export. All malformed lines are synthetic test data."""

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from claimrisk.plans import exchange, scoring
from claimrisk.schemas import CLAIMS, CSV_LINES, LABEL, PROVIDERS
from claimrisk.sources import csv_lines
from claimrisk.sources.csv_files import read_csv, read_csv_inferred
from claimrisk.sources.tables import open_table, read_table
from claimrisk.sources.versions import get_current_version
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.event_log import recorded_stages
from tests.support import (
    amounts,
    assert_same_rows,
    column,
    day,
    settings,
    table,
    write_table,
    read_published_csv,
)

HEADER = ",".join(CLAIMS.names)
VALID_FIELDS = dict(
    zip(
        CLAIMS.names,
        "c1,p1,GP,d1,12.50,2024-02-29,patient1,1,north,0".split(","),
        strict=True,
    )
)


def make_csv_line(**overrides: str) -> str:
    return ",".join((VALID_FIELDS | overrides).values())


def create_lines_df(spark, *lines: str):
    rows = [
        {"line_id": line_id, "file_name": "claims.csv", "line_text": line}
        for line_id, line in enumerate(lines)
    ]
    return table(spark, rows, CSV_LINES)


def test_invalid_lines_get_first_matching_rejection_reason(spark):
    expected_reasons = {
        make_csv_line(): None,
        make_csv_line(
            claim_amount="NaN", claim_date='""', submission_count='"NA"'
        ): None,
        make_csv_line(region='"' + 'long, ""quoted"" text ' * 20_000 + '"'): None,
        make_csv_line(region='"open'): "bad_shape",
        make_csv_line(region='a"b'): "bad_shape",
        make_csv_line(region=' "a"'): "bad_shape",
        make_csv_line() + ",": "bad_shape",
        make_csv_line(claim_id="NA", claim_amount="x"): "missing_id",
        make_csv_line(claim_amount="1e3", claim_date="x"): "bad_amount",
        make_csv_line(claim_amount="12 "): "bad_amount",
        make_csv_line(claim_date="2023-02-29"): "bad_date",
        make_csv_line(claim_date="2024-2-9"): "bad_date",
        make_csv_line(submission_count="9" * 19): "bad_count",
        make_csv_line(submission_count="\u0661"): "bad_count",
        make_csv_line(**{LABEL: ""}): "bad_label",
        HEADER: "bad_amount",
    }
    validated_df = csv_lines.validate_lines(
        create_lines_df(spark, HEADER, "", *expected_reasons)
    )
    assert column(validated_df, "reason", "line_id") == list(expected_reasons.values())


def test_single_nonconforming_value_widens_inferred_column_type(spark):
    lines_df = create_lines_df(
        spark, "a,b,c,d,e", "1,1,1,,1", f"-2,2.5,x,NA,{'9' * 19}", "short", '",,,,'
    )
    inferred_types = column(
        csv_lines.infer_column_types(lines_df), "inferred_type", "column_position"
    )
    assert inferred_types == ["integer", "double", "string", "empty", "double"]


def test_load_uses_per_file_headers_across_input_splits(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "loaded")
    input_dir.mkdir()
    large_file_lines = [
        "\ufeff" + HEADER,
        *(make_csv_line(claim_id=f"a{i}") for i in range(500)),
        make_csv_line(claim_amount="oops"),
    ]
    (input_dir / "large.csv").write_bytes("\r\n".join(large_file_lines).encode())
    reversed_column_lines = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER, make_csv_line(claim_id="b"))
    ]
    (input_dir / "backwards.csv.gz").write_bytes(
        gzip.compress("\n".join(reversed_column_lines).encode())
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        loaded_df = exchange.load_csv_files(spark, str(input_dir), output_dir)
    assert column(loaded_df, "claim_id", "line_id") == [
        "b",
        *(f"a{i}" for i in range(500)),
    ]
    assert loaded_df.select("claim_amount", "claim_date").distinct().collect() == [
        (12.5, day(59))
    ]
    (rejected_row,) = open_table(spark, f"{output_dir}/quarantine").collect()
    assert rejected_row.file_name.endswith("large.csv") and rejected_row[2:] == (
        "bad_amount",
        large_file_lines[-1],
    )
    assert get_current_version(spark, output_dir).notes["report"] == {
        "claims": 501,
        "quarantine": 1,
    }


def test_export_is_sorted_by_date_and_round_trips_through_external_reader(
    spark, tmp_path, as_if_large
):
    dated_rows = [
        {"region": text, "claim_date": day(-i)}
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    claims_path = write_table(
        tmp_path / "claims.parquet", [{"region": None, "claim_date": None}, *dated_rows]
    )
    exported_df = exchange.export_claims_by_date(
        spark, claims_path, str(tmp_path / "new" / "export")
    )
    assert column(exported_df, "region", "row_position") == [
        *reversed(EDGE_CASE_STRINGS),
        None,
    ]
    assert [
        row["region"] for row in read_published_csv(tmp_path / "new/export", "claims")
    ] == [*reversed(EDGE_CASE_STRINGS), ""]


def test_export_scans_output_files_only_once(spark, tmp_path):
    rows = [{"claim_id": f"c{i:04d}", "claim_date": day(i // 7)} for i in range(5_000)]
    claims_path = write_table(tmp_path / "claims.parquet", reversed(rows))
    many_files_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf), recorded_stages(spark) as stages:
        exported_rows = exchange.export_claims_by_date(
            spark, claims_path, f"{tmp_path}/an export"
        ).collect()
    numbered_ids = [(row.row_position, row.claim_id) for row in exported_rows]
    assert_same_rows(numbered_ids, enumerate((row["claim_id"] for row in rows), 1))
    # The sort accounts for two passes, one of which samples the range partition boundaries.
    assert stages.passes_over(len(rows)) == 3


@pytest.mark.parametrize("rows_per_file", ["0", "2"])
def test_export_numbers_duplicate_and_all_null_rows_in_file_order(
    spark, tmp_path, as_if_large, rows_per_file
):
    dated_rows = [
        {"claim_id": f"c{i // 3:02d}", "claim_date": day(i // 6)} for i in range(60)
    ]
    rows = [
        {"claim_id": None},
        *dated_rows,
        *[dict.fromkeys(CLAIMS.names)] * 3,
        {"claim_id": "z", "claim_date": None},
    ]
    claims_path = write_table(tmp_path / "claims.parquet", reversed(rows))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        exported_df = exchange.export_claims_by_date(
            spark, claims_path, f"{tmp_path}/export"
        )
    assert_same_rows(
        exported_df.select("row_position", "claim_id"),
        enumerate((row["claim_id"] for row in rows), 1),
    )


def test_empty_export_returns_no_rows(spark, tmp_path, at_either_size):
    claims_path = write_table(tmp_path / "claims.parquet", [])
    assert (
        exchange.export_claims_by_date(
            spark, claims_path, f"{tmp_path}/export"
        ).collect()
        == []
    )


def test_export_superseded_by_concurrent_run_numbers_published_rows(
    spark, tmp_path, as_if_large, monkeypatch
):
    earlier_path, later_path = (
        write_table(tmp_path / f"{count}.parquet", [{}] * count) for count in (40, 80)
    )

    def read_after_concurrent_export(*args):
        monkeypatch.undo()
        exchange.export_claims_by_date(spark, later_path, f"{tmp_path}/export")
        return read_table(*args)

    monkeypatch.setattr(exchange, "read_table", read_after_concurrent_export)
    exported_df = exchange.export_claims_by_date(
        spark, earlier_path, f"{tmp_path}/export"
    )
    assert column(exported_df, "row_position") == list(range(1, 81))


def test_large_amounts_round_trip_without_scientific_notation(spark, tmp_path):
    amount_strings = ["9999999.99", "10000000.0", "-12345678.9", "987654321098.76"]
    claims_path = write_table(
        tmp_path / "claims.parquet", amounts(*map(float, amount_strings))
    )
    exchange.export_claims_by_date(spark, claims_path, f"{tmp_path}/export")
    assert [
        row["claim_amount"] for row in read_published_csv(tmp_path / "export", "claims")
    ] == amount_strings
    loaded_df = exchange.load_csv_files(
        spark, f"{tmp_path}/export", f"{tmp_path}/loaded"
    )
    assert column(loaded_df, "claim_amount") == list(map(float, amount_strings))


def test_both_readers_parse_na_as_null_but_export_preserves_it(spark, tmp_path):
    null_overrides = [
        {name: null_token}
        for name in CLAIMS.names[1:-1]
        for null_token in ("NA", '"NaN"', '""')
    ]
    row_overrides = [
        *null_overrides,
        {"provider_id": "na"},
        {"provider_category": " NA"},
        {"claim_amount": "99.00"},
    ]
    input_path = tmp_path / "claims.csv"
    input_path.write_text(
        "\n".join(
            [
                HEADER,
                *(
                    make_csv_line(claim_id=f"c{i}", **overrides)
                    for i, overrides in enumerate(row_overrides)
                ),
            ]
        )
    )
    exchange.load_csv_files(spark, str(input_path), f"{tmp_path}/loaded")
    scored_after_load = scoring.score_claims(
        spark, f"{tmp_path}/loaded/claims", f"{tmp_path}/a"
    ).collect()
    assert len(scored_after_load) == len(row_overrides) and {
        row.provider_id for row in scored_after_load
    } == {"p1", "na", None}
    assert_same_rows(
        scoring.score_claims(spark, str(input_path), f"{tmp_path}/b"), scored_after_load
    )
    single_run_df = scoring.score_csv_files(spark, str(input_path), f"{tmp_path}/c")
    assert_same_rows(single_run_df.drop("line_id", "file_name"), scored_after_load)
    claims_path = write_table(tmp_path / "claims.parquet", [{"region": "NA"}])
    assert column(
        exchange.export_claims_by_date(spark, claims_path, f"{tmp_path}/export"),
        "region",
    ) == ["NA"]


def test_trusted_csv_is_read_by_column_name_or_with_inferred_schema(spark, tmp_path):
    path = tmp_path / "providers.csv"
    path.write_text("beds,provider_category,provider_id\n12,GP,007\n")
    assert read_table(spark, str(path), PROVIDERS).collect() == [("007", "GP")]
    assert dict(read_csv_inferred(spark, str(path)).dtypes)["beds"] == "int"


@pytest.mark.parametrize("spoiled", ["12.50", "region"])
def test_trusted_csv_with_invalid_value_or_header_raises(spark, tmp_path, spoiled):
    (tmp_path / "claims.csv").write_text(
        f"{HEADER}\n{make_csv_line()}".replace(spoiled, "oops")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="claims.csv"):
        read_csv(spark, str(tmp_path), CLAIMS).collect()


def test_parse_error_reports_value_and_source_file(spark, tmp_path):
    (tmp_path / "claims.csv").write_text(
        f"{HEADER}\n{make_csv_line(claim_amount='oops')}"
    )
    with pytest.raises(
        PySparkException, match="'oops' as claim_amount in .*claims.csv"
    ):
        read_table(spark, str(tmp_path), CLAIMS)
