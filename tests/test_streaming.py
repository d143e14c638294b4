"""Tests for the streaming jobs, adding one input file at a time and restarting after each."""

import re
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from crewledger import Database, streaming
from crewledger.plans.loading.lookups import get_staged_names
from crewledger.runtime import get_shared_folder
from crewledger.sources.database import Draft, open_output, read_table
from crewledger.tables import CHANGES, HISTORY, REQUESTS, SHEET, STAGING
from tests.builders import (
    NOON,
    catalog,
    change,
    employee,
    create_df,
    grant_log,
    period,
    read_rows,
    sheet_line,
    staged,
    collect_tuples,
    write_table,
)


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a helper that adds an input file, runs a job to completion and opens its output."""
    input_dir = tmp_path / "inbox"

    def run_job(start_query, spec, rows):
        write_table(input_dir / f"{len(list(input_dir.glob('*')))}.parquet", spec, rows)
        start_query(
            streaming.read_feed(spark, str(input_dir), spec), output
        ).awaitTermination()
        return Database.open(spark, output)

    return run_job


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a helper that runs an action, simulating a crash just before or after publishing."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if request.param == "after":
            original_publish(draft)
        raise ConnectionError("the application was lost")

    def run_with_crash(action):
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(Draft, "publish", failing_publish)
            action()

    return run_with_crash


def test_lines_are_ingested_exactly_once_after_crash(deliver, crash):
    run_batch = partial(deliver, streaming.ingest_sheet, SHEET)
    crash(lambda: run_batch([sheet_line(1), sheet_line(2, start_dt="soon")]))
    db = run_batch([sheet_line(3, salary="\t7 ")])
    assert collect_tuples(
        streaming.line_destinations(db), "line_id", "destination", "salary"
    ) == [
        (1, "staging", 50_000),
        (2, "quarantine", None),
        (3, "staging", 7),
    ]
    assert collect_tuples(db.read("rejected_lines"), "start_dt", "reasons") == [
        ("soon", "start_dt:bad_date")
    ]


def test_lookup_ids_are_stable_across_batches(spark, deliver, odd_firm):
    rows = read_rows(odd_firm, STAGING)
    run_batch = partial(deliver, streaming.keep_lookups, STAGING)
    id_cols = ["table_name", "lookup_id", "lookup_name"]
    initial_lookups = collect_tuples(
        streaming.lookup_usage(run_batch(rows[:4])), *id_cols
    )
    usage_df = streaming.lookup_usage(run_batch(rows[4:]))

    final_lookups = collect_tuples(usage_df, *id_cols)
    assert set(initial_lookups) < set(final_lookups)
    assert len({row[:2] for row in final_lookups if row[1] > 0}) == len(final_lookups)
    usage_cols = ["table_name", "lookup_name", "staged_rows"]
    expected_df = get_staged_names(read_table(spark, odd_firm, STAGING))
    assert collect_tuples(usage_df, *usage_cols) == collect_tuples(
        expected_df, *usage_cols
    )


def test_late_arriving_older_row_does_not_overwrite_current_record(spark, deliver):
    run_batch = partial(deliver, streaming.upsert_records, STAGING)
    later_date = date(2022, 1, 1)
    run_batch(
        [
            staged(start_dt=later_date, location=" Mill "),
            staged("E2"),
            staged("E3", email=None),
        ]
    )
    run_batch(
        [staged(), staged("E2", hire_dt=later_date, start_dt=None, manager="#N/A")]
    )
    db = run_batch([staged("E2")])
    assert collect_tuples(
        streaming.current_records(db), "emp_id", "location", "manager_nm"
    ) == [
        ("E1", "Mill", "Bo Marsh"),
        ("E2", "Quay", None),
    ]
    assert collect_tuples(db.read("record_quarantine"), "emp_id", "reasons") == [
        ("E3", "missing_email")
    ]
    assert_reads_only_buckets(
        db, "employee_record", create_df(spark, "emp_id string", [("E1",)])
    )


def test_audit_deduplicates_changes_within_and_across_batches(deliver):
    run_batch = partial(deliver, streaming.audit_changes, CHANGES)
    first = change(1, "NOTE", emp_id="E1")
    second = change(2, "NOTE", emp_id="E1")
    late_change = change(0, "NOTE", changed_at=NOON - timedelta(days=365))
    run_batch([second, second])
    run_batch([])
    assert collect_tuples(
        streaming.audit_summary(run_batch([late_change, first, second]))
    ) == [
        (date(2024, 6, 1), None, "NOTE", 1, 0, 0),
        (date(2025, 6, 1), None, "NOTE", 2, 1, 2),
    ]


def test_headcounts_handle_out_of_order_changes_after_crash(
    spark, deliver, tiny_firm, crash
):
    db_path = tiny_firm(
        employee=[
            employee(),
            employee("E2"),
            employee("E3", dept_id=99),
            employee("E4"),
        ],
        employee_job_history=[period(1), period(2), period(3, "E2"), period(4, "E3")],
    )
    job = partial(streaming.track_headcount, db=Database.open(spark, db_path))
    run_batch = partial(deliver, job, CHANGES)
    termination = change(
        3, "END_EMPLOYMENT", emp_id="E2", effective_dt=date(2025, 1, 1)
    )

    db = run_batch([change(9, "TRANSFER", emp_id="E1", dept_id=5), termination])
    assert collect_tuples(streaming.current_headcounts(db)) == [
        ("Fleet", 0, 0, 1),
        ("Sales", 2, 1, 0),
    ]
    crash(
        lambda: run_batch(
            [change(n, "TRANSFER", emp_id=f"E{n}", dept_id=5) for n in (2, 3, 4)]
        )
    )
    ignored_transfers = [change(n, "TRANSFER", emp_id="E1", dept_id=n) for n in (1, 99)]
    db = run_batch([*ignored_transfers, termination])
    assert collect_tuples(streaming.current_headcounts(db)) == [
        ("Fleet", 0, 1, 2),
        ("Sales", 2, 0, 0),
    ]


def test_denial_counts_accumulate_across_batches(spark, deliver, tiny_firm):
    db_path = tiny_firm(
        catalog_column=catalog(HISTORY),
        grant_log=grant_log(("GRANT", "u", HISTORY.name, "emp_id")),
    )
    job = partial(streaming.count_denials, db=Database.open(spark, db_path))
    run_batch = partial(deliver, job, REQUESTS)

    def make_request(request_id, column, grantee="u"):
        target = {
            "table_name": HISTORY.name,
            "column_name": column,
            "privilege_type": "SELECT",
        }
        return target | {
            "request_id": request_id,
            "requested_at": NOON,
            "grantee": grantee,
        }

    assert streaming.hourly_denials(run_batch([make_request(5, "emp_id")])).isEmpty()
    run_batch(
        [
            make_request(1, "salary"),
            make_request(2, "*"),
            make_request(3, "end_dt", None),
        ]
    )
    db = run_batch(
        [
            make_request(1, "salary"),
            make_request(4, "end_dt"),
            make_request(6, None, None),
        ]
    )
    assert collect_tuples(streaming.hourly_denials(db).drop("hour_start")) == [
        (None, 2, 2, 0),
        ("u", 4, 3, 2),
    ]


def test_rejects_existing_output_with_missing_checkpoint(spark, deliver, output):
    draft = open_output(spark, output)
    draft.notes["last_batch"] = 4
    draft.publish()
    with pytest.raises(RuntimeError, match="_stream"):
        deliver(streaming.audit_changes, CHANGES, [change(1, "NOTE")])


def test_small_batches_are_compacted_and_scratch_data_is_removed(
    spark, tiny_firm, tmp_path, output
):
    emp_ids = [f"E{n}" for n in range(10)]
    db_path = tiny_firm(
        employee=map(employee, emp_ids),
        employee_job_history=[period(n, emp_id) for n, emp_id in enumerate(emp_ids)],
    )
    for n, emp_id in enumerate(emp_ids):
        transfer = change(n, "TRANSFER", emp_id=emp_id, dept_id=5)
        write_table(tmp_path / "inbox" / f"{n}.parquet", CHANGES, [transfer])
    stream_df = streaming.read_feed(
        spark, str(tmp_path / "inbox"), CHANGES, files_per_batch=1
    )
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_paths_before = set(shared_dir.iterdir())
    streaming.track_headcount(
        stream_df, output, Database.open(spark, db_path)
    ).awaitTermination()

    db = Database.open(spark, output)
    assert collect_tuples(streaming.current_headcounts(db)) == [
        ("Fleet", 0, 0, 10),
        ("Sales", 10, 0, 0),
    ]
    assert db.version == 11 and len(db.paths("employee_placement")) == 4
    assert collect_tuples(
        db.read("employee_placement").groupBy("place.dept_id").count()
    ) == [(5, 10)]
    assert set(shared_dir.iterdir()) <= scratch_paths_before
    assert_reads_only_buckets(
        db, "employee_placement", create_df(spark, "emp_id string", [("E1",)])
    )


def test_state_reads_prune_buckets_by_batch_keys(spark, deliver, tiny_firm):
    job = partial(streaming.count_denials, db=Database.open(spark, tiny_firm()))
    requests = [
        {"request_id": n * 10**9, "requested_at": NOON - timedelta(n)} for n in range(3)
    ]
    db = deliver(job, REQUESTS, requests)
    request_ids_df = create_df(spark, "request_id bigint", [(0,), (2 * 10**9,)])
    assert_reads_only_buckets(db, "seen_requests", request_ids_df)
    hours_df = create_df(spark, "hour_start timestamp", [(NOON,)])
    assert_reads_only_buckets(db, "hourly_requests", hours_df)


def assert_reads_only_buckets(db, table, keys_df):
    df = db.read(table, keys_df)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    partition_filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all("_bucket" in expr for expr in partition_filters)
    assert df.count() == keys_df.count()
