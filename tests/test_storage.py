"""Tests for atomic output replacement and exactly-once upserts, regardless of where a run fails."""

import datetime
import shutil

import pytest
from pyspark.sql.functions import col

from claimrisk.plans import intake
from claimrisk.plans.intake import ClaimStore
from claimrisk.queries import intake_sql
from claimrisk.queries.data_folder import load
from claimrisk.schemas import CLAIMS, SUBMISSIONS
from claimrisk.sources.files import Location
from claimrisk.sources.keyed_table import MissingUpsertHistoryError, KeyedTable
from claimrisk.sources.literals import create_literal_df
from claimrisk.sources.pruning import build_date_window_filter
from claimrisk.sources.tables import read_table
from claimrisk.sources.versions import new_version, resolve
from tests.event_log import recorded_stages
from tests.failures import stopped_before_commit
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    settings,
    table,
    write_table,
)

TABLE_SCHEMA = "name string, value long"
TOTALS_AFTER_MERGE_SQL = f"""
SELECT (month || '-01')::DATE AS month, claims_after AS claims, round(amount_after * 100) AS cents
FROM ({intake_sql.REFRESH_MONTHLY_TOTALS})
WHERE claims > 0
"""


def write_version(spark, output_dir, text):
    with new_version(spark, output_dir) as version:
        Location(spark, version / "note.json").write_json({"text": text})


def read_current_text(spark, output_dir):
    return Location(spark, resolve(spark, f"{output_dir}/note.json")).read_json()[
        "text"
    ]


def make_submissions(claim_ids, first=1):
    defaults = {
        "received_at": datetime.datetime(2024, 6, 1),
        "claim_amount": 20.0,
        "patient_id": "x",
    }
    return [
        defaults | {"submission_id": i, "claim_id": claim_id}
        for i, claim_id in enumerate(claim_ids, first)
    ]


def test_output_resolves_to_last_committed_version(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    with stopped_before_commit(output_dir):
        write_version(spark, output_dir, "never finished")
    with pytest.raises(FileNotFoundError):
        resolve(spark, output_dir)
    write_version(spark, output_dir, "first")
    with stopped_before_commit(output_dir):
        write_version(spark, output_dir, "never finished")
    assert read_current_text(spark, output_dir) == "first"
    write_version(spark, output_dir, "second")
    assert read_current_text(spark, output_dir) == "second"


def test_concurrent_runs_use_separate_directories(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as first_version, new_version(
        spark, str(tmp_path)
    ) as second_version:
        assert first_version.path != second_version.path


def test_older_run_committing_last_does_not_overwrite_newer_version(spark, tmp_path):
    with new_version(spark, str(tmp_path)) as older_version:
        Location(spark, f"{older_version.stage_csv('table')}/part.csv").create(
            b"earlier"
        )
        with new_version(spark, str(tmp_path)) as newer_version:
            Location(spark, f"{newer_version.stage_csv('table')}/part.csv").create(
                b"later"
            )
    assert (tmp_path / "table.csv" / "part.csv").read_text() == "later"


def test_hidden_path_filter_applies_only_below_table_root(spark, tmp_path):
    table_dir = tmp_path / "_landing zone" / "claims"
    write_table(table_dir / "_temporary" / "half_written.parquet", [{}])
    with pytest.raises(FileNotFoundError, match="No data files"):
        read_table(spark, str(table_dir), CLAIMS)
    file_path = write_table(table_dir / "finished.parquet", [{}])
    assert (
        read_table(spark, str(table_dir), CLAIMS).count()
        == read_table(spark, f"file://{file_path}", CLAIMS).count()
        == 1
    )


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, ("name",), max_layers=3
    )
    expected = {}
    assert keyed_table.read().collect() == []
    for step in range(6):
        changes = {f"key{step}": step, f"key{step // 2}": step}
        keyed_table.upsert(
            create_literal_df(spark, list(changes.items()), TABLE_SCHEMA)
        )
        expected |= changes
        assert_same_rows(keyed_table.read(), expected.items())
    assert keyed_table.read_for(
        create_literal_df(spark, [("key1", 0), ("absent", 0)], TABLE_SCHEMA)
    ).collect() == [("key1", 3)]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, ("name",), max_layers=2
    )
    keyed_table.upsert(
        spark.range(50_000).selectExpr("string(id) AS name", "xxhash64(id) AS value")
    )
    initial_bytes = Location(spark, keyed_table.path).total_bytes()
    for step in range(4):
        keyed_table.upsert(
            create_literal_df(spark, [("0", step), (f"new{step}", step)], TABLE_SCHEMA)
        )
    assert Location(spark, keyed_table.path).total_bytes() < 1.1 * initial_bytes
    rows = keyed_table.read().collect()
    assert (len(rows), dict(rows)["0"]) == (50_004, 3)


def test_batch_too_large_to_broadcast_does_not_shuffle_unchanged_rows(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ("name",))
    keyed_table.upsert(
        spark.range(100_000).selectExpr("string(id) AS name", "id AS value")
    )
    batch_df = spark.range(99_000, 101_000).selectExpr(
        "string(id) AS name", "-id AS value"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        matched_rows = keyed_table.read_for(batch_df).collect()
        keyed_table.upsert(batch_df)
        merged_rows = keyed_table.read().collect()
    assert_same_rows(matched_rows, [(str(n), n) for n in range(99_000, 100_000)])
    assert_same_rows(
        merged_rows, [(str(n), n if n < 99_000 else -n) for n in range(101_000)]
    )
    assert stages.shuffled < 30_000


def test_large_batch_lookup_matches_int_and_long_keys(spark, tmp_path, as_if_large):
    keyed_table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ("value",))
    keyed_table.upsert(create_literal_df(spark, [("a", 1), ("b", 2)], TABLE_SCHEMA))
    for key_type in ("int", "long"):
        assert keyed_table.read_for(
            create_literal_df(spark, [(2,), (2,), (None,)], f"value {key_type}")
        ).collect() == [("b", 2)]


def test_large_merge_scans_stored_claims_once_for_key_lookup(spark, tmp_path):
    rows = make_submissions([None, *(f"c{i:05d}" for i in range(19_000, 21_000))])
    claims_path = write_table(tmp_path / "claims.parquet", [{}] * 20_000)
    submissions_path = write_table(
        tmp_path / "claim_submissions.parquet", rows + rows[:50], SUBMISSIONS
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_stages(spark) as stages:
        intake.upsert_submissions(
            spark, claims_path, submissions_path, f"{tmp_path}/store"
        ).write.parquet(f"{tmp_path}/merged")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/merged"),
        intake_sql.UPSERT_CLAIM_SUBMISSIONS,
        str(tmp_path),
    )
    # One full scan each to copy the claims, aggregate totals, look up keys and return the result.
    assert sum(records_read >= 20_000 for records_read in stages.values()) == 4


@pytest.mark.parametrize("max_layers", [1, 2, 12])
def test_merge_returns_all_rows_including_null_and_duplicate_ids(
    spark, tmp_path, as_if_large, max_layers
):
    store = ClaimStore(spark, str(tmp_path))
    store.claims.max_layers = max_layers
    unchanged_ids = [None, None, "twice", "twice", *(f"c{i}" for i in range(20_000))]
    store.start_from(
        table(spark, [{"claim_id": key} for key in [*unchanged_ids, "a", "a", ""]])
    )
    expected = [
        *((key, 1, "kept") for key in unchanged_ids),
        ("a", 2, "updated"),
        ("a", 2, "updated"),
    ]
    store.record(table(spark, make_submissions(["a", None]), SUBMISSIONS))
    assert_same_rows(
        store.merge().select("claim_id", "submission_count", "change_type"),
        [*expected, ("", 1, "kept")],
    )
    store.record(table(spark, make_submissions(["", "new"], first=3), SUBMISSIONS))
    merged_rows = store.merge().collect()
    assert_same_rows(
        merged_rows,
        KeyedTable.find(spark, store.claims.path)
        .read()
        .select(*CLAIMS.names, "change_type"),
    )
    assert {row.claim_id for row in merged_rows if row.change_type != "kept"} == {
        "a",
        "",
        "new",
    }


def test_store_converges_despite_out_of_order_batches_replays_and_failures(
    spark, awkward_data, tmp_path
):
    store = ClaimStore(spark, str(tmp_path))
    claims_df = load(spark, awkward_data, "claims")
    submissions_df = load(spark, awkward_data, "claim_submissions")
    store.start_from(claims_df)

    def apply_batch(condition: str) -> None:
        store.record(submissions_df.where(condition))
        store.merge()
        store.refresh_totals()

    with stopped_before_commit(store.claims.path):
        apply_batch("submission_id > 600")
    assert_same_rows(store.claims.read().select(*claims_df.columns), claims_df)
    with stopped_before_commit(store.totals.path):
        apply_batch("submission_id % 2 = 0")
    with stopped_before_commit(store.ledger.path):
        apply_batch("submission_id < 300")
    apply_batch("submission_id % 3 = 0")
    apply_batch("true")

    assert_matches_sql(store.merge(), intake_sql.UPSERT_CLAIM_SUBMISSIONS, awkward_data)
    assert_same_rows(
        read_table(spark, f"{tmp_path}/claims", CLAIMS),
        store.merge().drop("change_type"),
    )
    assert_matches_sql(
        store.totals.read().where("claims != 0 OR cents != 0"),
        TOTALS_AFTER_MERGE_SQL,
        awkward_data,
    )
    assert_same_rows(
        store.quarantine.read(),
        submissions_df.where(col("claim_id").isNull()).distinct(),
    )


def test_monthly_totals_refresh_is_idempotent_on_restart_and_replay(
    spark, awkward_data, tmp_path
):
    paths = (
        f"{awkward_data}/claims.parquet",
        f"{awkward_data}/claim_submissions.parquet",
        str(tmp_path),
    )
    with stopped_before_commit(f"{tmp_path}/monthly_totals"):
        intake.refresh_monthly_totals(spark, *paths)
    assert_matches_sql(
        intake.refresh_monthly_totals(spark, *paths),
        intake_sql.REFRESH_MONTHLY_TOTALS,
        awkward_data,
    )
    files_before_replay = set(tmp_path.rglob("*"))
    assert_matches_sql(
        intake.refresh_monthly_totals(spark, *paths),
        intake_sql.REFRESH_MONTHLY_TOTALS,
        awkward_data,
    )
    assert set(tmp_path.rglob("*")) == files_before_replay


def test_follow_raises_when_upsert_history_is_missing(spark, tmp_path):
    source_table = KeyedTable(spark, f"{tmp_path}/source", TABLE_SCHEMA, ("name",))
    for step in range(3):
        source_table.upsert(
            create_literal_df(spark, [(f"key{step}", step)], TABLE_SCHEMA)
        )
    shutil.copytree(
        source_table.path,
        tmp_path / "reclaimed",
        ignore=shutil.ignore_patterns("v000002-*"),
    )
    target_table = KeyedTable(spark, f"{tmp_path}/follower", TABLE_SCHEMA, ("name",))
    with pytest.raises(MissingUpsertHistoryError):
        target_table.follow(
            KeyedTable.find(spark, f"{tmp_path}/reclaimed"), lambda df: df
        )
    target_table.follow(source_table, lambda df: df)
    assert_same_rows(target_table.read(), source_table.read())


def test_small_batch_lookup_returns_only_matches_and_uses_data_skipping(
    spark, tmp_path, at_either_size
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), TABLE_SCHEMA, ("name",), clustered_by="name"
    )
    keyed_table.upsert(
        spark.range(600_000).selectExpr("string(id) AS name", "id AS value")
    )
    batch_df = create_literal_df(
        spark, [("17", 0), ("17", 0), ("99999", 0), ("absent", 0)], TABLE_SCHEMA
    )
    with recorded_stages(spark) as stages:
        assert_same_rows(
            keyed_table.read_for(batch_df), [("17", 17), ("99999", 99_999)]
        )
    assert 0 < max(stages.values()) <= 60_000


def test_date_window_filter_skips_gap_between_late_arriving_and_recent_dates(spark):
    dates_df = spark.range(2_000).selectExpr(
        "date_from_unix_date(int(id)) AS claim_date", "id"
    )
    batch_df = dates_df.where("id = 50 OR id BETWEEN 1900 AND 1940")
    filtered_df = dates_df.where(build_date_window_filter(batch_df, "claim_date", 7))
    assert column(filtered_df, "id", "id") == [*range(43, 58), *range(1893, 1948)]


def test_writer_lists_versions_only_once(spark, tmp_path, monkeypatch):
    keyed_table = KeyedTable(spark, str(tmp_path), TABLE_SCHEMA, ("name",))
    keyed_table.upsert(create_literal_df(spark, [("a", 1)], TABLE_SCHEMA))
    monkeypatch.delattr(Location, "names")
    keyed_table.add_unseen(
        create_literal_df(spark, [("a", 1), ("b", 2), ("b", 2)], TABLE_SCHEMA)
    )
    assert_same_rows(keyed_table.read(), [("a", 1), ("b", 2)])
