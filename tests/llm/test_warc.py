import struct
from pathlib import Path

import pytest
import zstandard

from crewledger.llm.jobs import archive_pages
from crewledger.llm.warc import read_warc, write_warc
from crewledger.llm.warc_format import InvalidRecord, parse_record
from tests.comparison import assert_same_table, run_duckdb
from tests.llm.corpus import (
    generate_text,
    read_sql_file,
    table,
    add_conflicting_columns,
    write_table,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# A handwritten synthetic record that the tests below deliberately corrupt.
WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n"
    b"WARC-Date: 2031-01-02T03:04:05Z\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_bytes(spark, warc_dir: Path, content: bytes, **options) -> list:
    (warc_dir / "a b.warc.zst").write_bytes(content)
    return read_warc(spark, str(warc_dir), **options).orderBy("offset").collect()


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.0", b"WARC/9", "unknown version"),
        (b"warc-type: ", b"warc type ", "malformed header"),
        (b"WARC-Record-ID", b"X", "missing warc-record-id"),
        (b"resource", b"revisit", "missing warc-profile"),
        (b"2031-01-02T", b"yesterday ", "malformed warc-date"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "missing end of record"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + WARC_RECORD, "wrong content-length"),
        (b"hello", b"jello", "wrong warc-block-digest"),
    ],
    ids=range(9),
)
def test_rejects_corrupt_records(old, new, fault):
    with pytest.raises(InvalidRecord, match=fault):
        parse_record(WARC_RECORD.replace(old, new))


@pytest.mark.parametrize(
    "stored", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_loads_zstd_dictionary_from_first_frame(spark, tmp_path, stored):
    samples = [WARC_RECORD + generate_text(seed).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(2048, samples)
    frame = zstandard.ZstdCompressor(dict_data=dictionary).compress(WARC_RECORD)
    dictionary_frame = build_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes()))
    rows = read_bytes(
        spark,
        tmp_path,
        dictionary_frame + frame + build_skippable_frame(0x184D2A50, b"note") + frame,
    )
    assert [(row.payload, row.url) for row in rows] == [
        (b"hello", "http://example.org/")
    ] * 2
    assert (rows[0].offset, rows[0].frame_bytes) == (len(dictionary_frame), len(frame))
    assert [row.payload for row in read_bytes(spark, tmp_path, frame)] == [None]


@pytest.mark.parametrize("stream_above", [0, 1 << 20], ids=["streamed", "fetched"])
def test_corrupt_frames_do_not_affect_other_records(spark, tmp_path, stream_above):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid = compress(WARC_RECORD)
    frames = [
        valid,
        valid[:-2] + b"??",
        valid,
        b"junk",
        valid,
        compress(b"\0" * 9999),
        valid,
        valid[:-9],
    ]
    options = {"stream_above": stream_above, "max_record_bytes": 5000}
    rows = read_bytes(spark, tmp_path, b"".join(frames), **options)
    assert [row.error is None for row in rows] == [True, False] * 4
    assert [row.frame_bytes for row in rows] == list(map(len, frames))
    assert [rows[5].error, rows[7].error] == ["oversized record", "truncated frame"]


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", generate_text(n, lang="bb")) for n in range(60)
    ]
    pages += [
        (60, None, None),
        (61, "a b\r\nX: y", WARC_RECORD.decode()),
        (None, "", "é" * 3_000_000),
    ]
    warc_dir = str(tmp_path / "with space")
    pages_df = add_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "digest", "payload"
    ).coalesce(1)
    assert write_warc(pages_df, warc_dir) == len(pages)
    (file,) = Path(warc_dir).iterdir()
    assert file.read_bytes().startswith(struct.pack("<I", 0x184D2A5D))

    records = read_warc(spark, warc_dir).orderBy("offset").collect()
    assert [record.payload.decode() for record in records] == [
        html or "" for *_, html in pages
    ]
    assert [record.url for record in records[60:62]] == [
        "about:blank",
        "a%20b%0D%0AX:%20y",
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, warc_dir)


def test_revisits_match_sql_with_skewed_payloads(spark, tmp_path, small_groups):
    texts = (
        ["é" * 500] * 40
        + ["x" * 999] * 3
        + ["y" * 2000] * 2
        + [None, "", generate_text(0, 500)]
    )
    data_dir = write_table(
        tmp_path, "pages", [(n, "u", t) for n, t in enumerate(texts)], PAGES_SCHEMA
    )
    assert_same_table(
        archive_pages(spark, data_dir),
        run_duckdb(read_sql_file("archive_pages"), data_dir),
    )


def test_archive_matches_sql_on_sample_data(spark, sample_firm):
    expected = run_duckdb(read_sql_file("archive_pages"), sample_firm)
    assert_same_table(archive_pages(spark, sample_firm), expected)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    rows = [(page_id, "u", "z" * 1000) for page_id in (None, 1, 1, 2, 2)]
    result = archive_pages(
        spark, write_table(tmp_path, "pages", rows, PAGES_SCHEMA)
    ).orderBy("page_id")
    assert [row.refers_to for row in result.collect()] == [2, 2, 2, None, None]
    assert (
        archive_pages(spark, write_table(tmp_path, "pages", [], PAGES_SCHEMA)).collect()
        == []
    )
