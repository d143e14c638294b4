import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from crewledger.sources.database import (
    Database,
    VersionConflict,
    open_draft,
    open_output,
)
from crewledger.sources.delimited import read_delimited, write_delimited
from crewledger.tables import DEPARTMENT, JOB_TITLE
from tests.builders import create_df, collect_tuples

HEADERS = {"number": "NO", "text": "FREE TEXT"}


def departments(spark, *rows):
    return create_df(spark, DEPARTMENT.schema, rows)


def test_draft_is_not_visible_until_published(spark, tiny_firm):
    db_path = tiny_firm()
    draft = open_draft(spark, db_path, db_path)
    draft.replace(DEPARTMENT, departments(spark, (9, "Legal")))

    assert collect_tuples(draft.read(DEPARTMENT)) == [(9, "Legal")]
    assert Database.open(spark, db_path).read(DEPARTMENT).count() == 2
    draft.publish()
    assert collect_tuples(Database.open(spark, db_path).read(DEPARTMENT)) == [
        (9, "Legal")
    ]
    assert Database.open(spark, db_path, version=0).read(DEPARTMENT).count() == 2


def test_table_can_be_overwritten_from_itself(spark, output):
    draft = open_output(spark, output)
    draft.replace(DEPARTMENT, departments(spark, (1, "a"), (2, "b")))
    initial_db = draft.publish()
    draft = initial_db.draft()
    draft.replace(DEPARTMENT, draft.read(DEPARTMENT).filter("dept_id = 1"))
    draft.publish()

    latest_db = Database.open(spark, output)
    assert collect_tuples(latest_db.read(DEPARTMENT)) == [(1, "a")]
    assert latest_db.highest_id(DEPARTMENT) == 2
    assert (
        Database.open(spark, output, initial_db.version).read(DEPARTMENT).count() == 2
    )


def test_draft_at_new_path_shallow_clones_without_modifying_source(
    spark, tiny_firm, output
):
    source_path = tiny_firm()
    draft = open_draft(spark, source_path, output)
    draft.append(DEPARTMENT, departments(spark, (9, "Legal")))
    draft.publish()

    cloned_db = Database.open(spark, output)
    assert cloned_db.read(DEPARTMENT).count() == 3
    assert cloned_db.paths(JOB_TITLE) == Database.open(spark, source_path).paths(
        JOB_TITLE
    )
    assert Database.open(spark, source_path).version == 0


def test_second_concurrent_writer_raises_version_conflict(spark, output):
    first_draft = open_output(spark, output)
    second_draft = open_output(spark, output)
    first_draft.notes["writer"] = 1
    first_draft.publish()
    with pytest.raises(VersionConflict):
        second_draft.publish()
    assert Database.open(spark, output).notes == {"writer": 1}


def test_copied_database_uses_its_own_files(spark, tmp_path):
    draft = open_output(spark, str(tmp_path / "the original"))
    draft.replace(DEPARTMENT, departments(spark, (1, "a")))
    draft.publish()
    shutil.copytree(tmp_path / "the original", tmp_path / "backup")

    backup_db = Database.open(spark, str(tmp_path / "backup"))
    assert all("/backup/" in path for path in backup_db.paths(DEPARTMENT))
    assert collect_tuples(backup_db.read(DEPARTMENT)) == [(1, "a")]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("crewledger.sources.database._PARTS_PER_TIER", 3)
    expected = {}
    for step, keys in enumerate([["a", None], ["a", "b"], [None], ["c"], ["b"], ["a"]]):
        expected |= dict.fromkeys(keys, step)
        draft = open_output(spark, output)
        draft.upsert(
            "counts",
            create_df(spark, "k string, v int", [(k, step) for k in keys]),
            ["k"],
        )
        db = draft.publish()
        assert sorted(collect_tuples(db.read("counts")), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(db.paths("counts")) <= 3

    keys_df = create_df(spark, "k string", [(None,), ("a",), ("a",), ("z",)])
    assert collect_tuples(db.read("counts", keys_df)) == [(None, 2), ("a", 5)]


def test_special_characters_round_trip_through_delimited_files(spark, output):
    # Synthetic values that exercise quoting and escaping edge cases.
    values = [
        "a,b",
        '"',
        '""',
        "a\\",
        'a\\"b',
        "x\r\ny",
        "x\ry",
        "\n",
        " a ",
        "\ta",
        "#N/A",
        None,
    ]
    df = create_df(spark, "number int, text string", enumerate([*values, ""]))
    write_delimited(df, output, HEADERS, lines_per_file=2)

    parsed_df = read_delimited(spark.read, output, HEADERS)
    actual = collect_tuples(parsed_df.withColumn("number", F.col("number").cast("int")))
    assert actual == [
        (number, text, None) for number, text in enumerate([*values, None])
    ]


@pytest.mark.parametrize("line_breaks_in_cells", [True, False])
def test_reads_spreadsheet_export_and_flags_malformed_rows(
    spark, tmp_path, line_breaks_in_cells
):
    text = "﻿NO;FREE TEXT\r\n1;a,b\r\n2\r\n3;c;d\r\n"
    (tmp_path / "export.csv").write_bytes(text.encode())
    parsed_df = read_delimited(
        spark.read, str(tmp_path), HEADERS, ";", line_breaks_in_cells
    )
    assert [(*row[:2], row[2] is not None) for row in collect_tuples(parsed_df)] == [
        ("1", "a,b", False),
        ("2", None, True),
        ("3", "c", True),
    ]


@pytest.mark.parametrize("header", ["NO,FREE TEXT", '"NO","FREE TEXT"'])
def test_preserves_embedded_lf_and_crlf_in_crlf_file(spark, tmp_path, header):
    text = f'{header}\r\n1,"x\r\ny"\r\n"2\r\n","x\ny"\r\n3,plain\r\n4,\r\n5,last'
    (tmp_path / "export.csv").write_bytes(text.encode())
    assert collect_tuples(
        read_delimited(spark.read, str(tmp_path), HEADERS, crlf=True)
    ) == [
        ("1", "x\r\ny", None),
        ("2\r\n", "x\ny", None),
        ("3", "plain", None),
        ("4", None, None),
        ("5", "last", None),
    ]


@pytest.mark.parametrize(
    "header", ["NO,TEXT", "FREE TEXT,NO", "NO", "NO,FREE TEXT,MORE"]
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header):
    (tmp_path / "sound.csv").write_text("NO,FREE TEXT\n1,a\n")
    (tmp_path / "other.csv").write_text(f"{header}\n2,b\n")
    with pytest.raises(Py4JJavaError, match="CSV header"):
        read_delimited(spark.read, str(tmp_path), HEADERS).collect()


def test_export_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_delimited(
            create_df(spark, "number int, text string", []), str(tmp_path), HEADERS
        )
