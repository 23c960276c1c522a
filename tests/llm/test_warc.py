import base64
import gzip
import hashlib
import random
import time
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punchloom.llm import jobs
from punchloom.llm.warc import quarantine_gaps, scan_archives, write_archives
from punchloom.llm.warc_format import gzip_member, serialize_record, sha1_base32
from punchloom.llm.warc_salvage import recover_records
from tests.llm.corpus import prose, write_corpus
from tests.support import assert_same_rows, make_local_df, collect_tuples

# All records, and the corruption applied to them, are synthetic test data.
PAYLOADS = [prose(30 * n**2, n).encode() for n in range(8)]
FIELDS = {"WARC-Type": "resource", "WARC-Date": "2025"}
RECORDS = [
    serialize_record(FIELDS | {"WARC-Record-ID": f"<urn:{n}>"}, payload)
    for n, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = list(map(gzip_member, RECORDS))
LARGE_RECORD = serialize_record(
    FIELDS | {"WARC-Record-ID": "<urn:large>"}, bytes(2 << 20)
)


def salvage_in_chunks(content: bytes, limit: int = 1 << 30, step: int = 1000) -> list:
    return list(
        recover_records(
            (content[pos : pos + step] for pos in range(0, len(content), step)), limit
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.floats(0, 1),
    st.integers(0, 900),
    st.binary(),
)
def test_recovers_all_records_outside_corrupt_range(
    segments, start_fraction, num_deleted, inserted
):
    original = b"".join(segments)
    start = int(start_fraction * len(original))
    content = original[:start] + inserted + original[start + num_deleted :]

    spans = salvage_in_chunks(content)

    end_offsets = accumulate(map(len, segments))
    intact_payloads = [
        payload
        for payload, segment, end in zip(PAYLOADS, segments, end_offsets)
        if end <= start or end - len(segment) >= start + num_deleted
    ]
    assert (
        set(intact_payloads)
        <= {s.payload for s in spans if not s.damage}
        <= set(PAYLOADS)
    )
    boundaries = list(accumulate((span.length for span in spans), initial=0))
    assert boundaries == [*(span.offset for span in spans), len(content)]


@pytest.mark.parametrize(
    ("spoiled", "damage"),
    [
        (RECORDS[1].replace(PAYLOADS[1], PAYLOADS[1].upper()), "digest mismatch"),
        (RECORDS[1].replace(PAYLOADS[1], PAYLOADS[1][5:]), "wrong content length"),
        (RECORDS[1].replace(b"Length: ", b"Length: 9999"), "truncated record"),
        (RECORDS[1][:40], "malformed header"),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "corrupt gzip member"),
        (GZIP_MEMBERS[7][:-300], "truncated gzip member"),
        (gzip_member(bytes(2 << 20)), "no record starts here"),
        (bytes(4093), "no record starts here"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(spoiled, damage):
    before, gap, after = salvage_in_chunks(GZIP_MEMBERS[0] + spoiled + RECORDS[2])
    assert (gap.offset, gap.length, gap.damage) == (
        len(GZIP_MEMBERS[0]),
        len(spoiled),
        damage,
    )
    assert (before.payload, after.payload) == (PAYLOADS[0], PAYLOADS[2])


def test_reads_archive_compressed_as_single_gzip_member():
    assert [
        span.payload for span in salvage_in_chunks(gzip.compress(b"".join(RECORDS)))
    ] == PAYLOADS


def test_reads_large_gzip_member_with_bounded_memory():
    archive = [gzip_member(LARGE_RECORD * 40 + bytes(80 << 20) + LARGE_RECORD)]

    tracemalloc.start()
    try:
        actual = [
            (s.damage, len(s.payload or b"")) for s in recover_records(archive, 3 << 20)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert actual == [
        *[(None, 2 << 20)] * 40,
        ("no record starts here", 0),
        (None, 2 << 20),
    ]
    assert peak_bytes < 32 << 20


@settings(deadline=None)
@given(st.floats(0, 1), st.integers(0, 900), st.binary(), st.integers(1, 50))
def test_recovery_is_independent_of_chunk_size(
    start_fraction, num_deleted, inserted, step
):
    original = b"".join(RECORDS)
    start = int(start_fraction * len(original))
    corrupted = original[:start] + inserted + original[start + num_deleted :]
    content = gzip_member(corrupted) + GZIP_MEMBERS[1] + corrupted

    assert salvage_in_chunks(content, step=step) == salvage_in_chunks(
        content, step=len(content)
    )


@settings(deadline=None, max_examples=200)
@given(st.sampled_from([0, 6]), st.floats(0.2, 1, exclude_max=True), st.booleans())
def test_truncated_member_yields_each_complete_record_once(
    level, keep_fraction, has_next_member
):
    member = gzip.compress(b"".join(RECORDS[1:]), level)
    truncated = member[: int(keep_fraction * len(member))]
    readable_bytes = len(zlib.decompressobj(31).decompress(truncated))
    boundaries = list(accumulate(map(len, RECORDS[1:]), initial=0))
    num_complete = sum(0 < end <= readable_bytes for end in boundaries)

    spans = salvage_in_chunks(truncated + GZIP_MEMBERS[0] * has_next_member)

    recovered = [span.payload for span in spans if not span.damage]
    assert recovered[:num_complete] == PAYLOADS[1 : num_complete + 1]
    assert (
        len(set(recovered)) == len(recovered)
        and (recovered[-1] == PAYLOADS[0]) == has_next_member
    )
    if not has_next_member:
        partial_gaps = [
            (0, boundaries[num_complete], readable_bytes - boundaries[num_complete])
        ] * (readable_bytes > boundaries[num_complete])
        gaps = [(gap.member, gap.offset, gap.length) for gap in spans if gap.damage]
        assert gaps == [*partial_gaps, (None, len(truncated), 0)]


def test_gap_inside_member_covers_only_corrupt_record():
    corrupt_record = RECORDS[3].replace(PAYLOADS[3], PAYLOADS[3].upper())
    spans = salvage_in_chunks(
        GZIP_MEMBERS[0]
        + gzip_member(b"".join([*RECORDS[1:3], corrupt_record, *RECORDS[4:]]))
    )

    (gap,) = (span for span in spans if span.damage)
    expected_location = (
        len(GZIP_MEMBERS[0]),
        len(RECORDS[1]) + len(RECORDS[2]),
        len(corrupt_record),
    )
    assert (gap.member, gap.offset, gap.length, gap.damage) == (
        *expected_location,
        "digest mismatch",
    )
    assert [s.payload for s in spans if not s.damage] == PAYLOADS[:3] + PAYLOADS[4:]


def test_recovers_records_before_mid_member_corruption():
    compressor = zlib.compressobj(wbits=31)
    valid_prefix = compressor.compress(b"".join(RECORDS[:4])) + compressor.flush(
        zlib.Z_FULL_FLUSH
    )
    *records, gap, after = salvage_in_chunks(
        valid_prefix + b"\xff" * 50 + GZIP_MEMBERS[5]
    )
    assert [record.payload for record in (*records, after)] == [
        *PAYLOADS[:4],
        PAYLOADS[5],
    ]
    assert (gap.member, gap.offset, gap.length) == (None, len(valid_prefix), 50)


@pytest.mark.parametrize("pack", [bytes, gzip_member], ids=["plain", "compressed"])
def test_oversized_records_are_verified_and_listed_without_payload(pack):
    corrupt_record = LARGE_RECORD.replace(bytes(2), b"??", 1)
    wrong_length_record = RECORDS[1].replace(b"Length: ", b"Length: 99999999")
    parts = [
        LARGE_RECORD,
        LARGE_RECORD,
        b"junk",
        RECORDS[2],
        corrupt_record,
        LARGE_RECORD,
        wrong_length_record,
    ]

    spans = salvage_in_chunks(pack(b"".join([*parts, RECORDS[3]])), limit=1 << 20)

    assert [span.length for span in spans[:-1]] == list(map(len, parts))
    expected_damage = {
        2: "no record starts here",
        4: "digest mismatch",
        6: "wrong content length",
    }
    assert [span.damage for span in spans] == [expected_damage.get(n) for n in range(8)]
    oversized = {
        (s.payload, s.payload_bytes, s.payload_digest) for s in (*spans[:2], spans[5])
    }
    assert oversized == {(None, 2 << 20, sha1_base32(bytes(2 << 20)))}


def test_parses_large_folded_header_containing_version_string():
    fields = {
        "WARC-Record-ID": "<urn:\r\n\t1>",
        "Note": "x" * (9 << 20),
        "Link": "about:WARC/1.1",
    }
    (record,) = salvage_in_chunks(
        serialize_record(FIELDS | fields, b"text"), step=1 << 16
    )
    assert (record.payload, record.headers["warc-record-id"]) == (b"text", "<urn: 1>")


@pytest.mark.parametrize(
    "line",
    [
        b"WARC/1.1\r\n",
        b"Note: WARC/1.1\r\n",
        b"WARC-Date: WARC/1.0\r\n",
        b"\x1f\x8b\x08",
    ],
)
def test_spurious_start_markers_are_scanned_in_linear_time(line):
    def measure_scan_seconds(size: int) -> float:
        start_time = time.process_time()
        gap, record = salvage_in_chunks(
            line * (size // len(line)) + b"\0" + RECORDS[1], step=1 << 16
        )
        assert gap.damage and record.payload == PAYLOADS[1]
        return time.process_time() - start_time

    assert measure_scan_seconds(1_000_000) < 30 * measure_scan_seconds(100_000) + 0.5


def test_scan_quarantines_gaps_and_reads_files_in_order_regardless_of_name(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    archive_dir = tmp_path / "some archives"
    quarantine_path = str(tmp_path / "gaps")
    archive_dir.mkdir()
    (archive_dir / "small.warc.gz").write_bytes(GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:-30])
    (archive_dir / "plain.warc").write_bytes(b"junk" + b"".join(RECORDS[2:4]))
    (archive_dir / "nameless").write_bytes(b"".join(RECORDS[4:]) + b"\n\n")
    (archive_dir / "empty.warc.gz").touch()

    records_df = quarantine_gaps(
        scan_archives(spark, str(archive_dir)), quarantine_path
    )

    assert_same_rows(
        collect_tuples(records_df.select("payload")), zip([PAYLOADS[0], *PAYLOADS[2:]])
    )
    assert sorted(
        collect_tuples(spark.read.parquet(quarantine_path).drop("archive", "member"))
    ) == [
        (0, 4, "no record starts here"),
        (len(GZIP_MEMBERS[0]), len(GZIP_MEMBERS[1]) - 30, "truncated gzip member"),
        (sum(map(len, RECORDS[4:])), 2, "no record starts here"),
    ]


def test_reads_large_archive_from_hadoop_filesystem_path(spark, configure, tmp_path):
    random_payload = random.Random(0).randbytes(1 << 20)
    member = gzip_member(
        serialize_record(FIELDS | {"WARC-Record-ID": "<urn:noise>"}, random_payload)
    )
    (tmp_path / "large.warc.gz").write_bytes(member * 140)
    configure({"fs.viewfs.mounttable.store.link./crawl": tmp_path.as_uri()})

    counts_df = (
        scan_archives(spark, "viewfs://store/crawl")
        .groupBy("damage", "payload_digest")
        .count()
    )

    assert collect_tuples(counts_df) == [(None, sha1_base32(random_payload), 140)]


def test_archives_roll_over_at_target_size(spark, tmp_path):
    rows = [(n, "u", prose(20 if n < 1500 else 600, n)) for n in range(2500)]
    pages_df = make_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(1)
    write_archives(pages_df, str(tmp_path / "out"), archive_bytes=256_000)

    sizes = sorted(file.stat().st_size for file in tmp_path.glob("out/*.warc.gz"))
    assert len(sizes) > 6 and sizes[2:] == pytest.approx(
        [256_000] * (len(sizes) - 2), rel=0.02
    )
    assert scan_archives(spark, str(tmp_path / "out")).filter(
        "damage IS NULL"
    ).count() == len(rows)


def test_round_trip_fails_when_page_is_missing(spark, monkeypatch, tmp_path):
    def write_truncated_archive(pages_df, path: str) -> None:
        write_archives(pages_df, str(tmp_path / "sound"))
        content = b"".join(
            file.read_bytes() for file in tmp_path.glob("sound/*.warc.gz")
        )
        Path(path).mkdir(parents=True)
        Path(path, "cut.warc.gz").write_bytes(content[:-50])

    monkeypatch.setattr(jobs, "write_archives", write_truncated_archive)
    data_dir = write_corpus(tmp_path, pages=[(n, "u", prose(50, n)) for n in range(5)])
    with pytest.raises(OSError, match="4 of 5 pages"):
        jobs.warc_round_trip(spark, data_dir, str(tmp_path / "store"))
    gaps_df = spark.read.parquet(str(tmp_path / "store" / "gaps"))
    assert collect_tuples(gaps_df.select("damage")) == [("truncated gzip member",)]


def test_round_trip_preserves_pages(spark, tmp_path):
    pages = [
        (1, "http://example.org/é x\r\nWARC-Type: fake", "<p>é\0😀\r\n\r\n"),
        (7, None, "<p>é\0😀\r\n\r\n"),
        (2, "http://example.org/", None),
        (3, "", ""),
        (4, "http://example.org/quote", RECORDS[1].decode()),
        (5, "http://example.org/huge", "x" * (17 << 20)),
    ]
    refers_to = {1: 7, 2: 3}
    store_dir = tmp_path / "store"
    result_df = jobs.warc_round_trip(
        spark, write_corpus(tmp_path, pages=pages), str(store_dir)
    )

    def make_expected_row(page_id: int, payload: bytes) -> tuple:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in refers_to else "response"
        return page_id, len(payload), digest, record_type, refers_to.get(page_id)

    assert_same_rows(
        collect_tuples(result_df),
        [make_expected_row(n, (html or "").encode()) for n, _, html in pages],
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in store_dir.glob("*/*.warc.gz")
    )
    assert decompressed.count(b"\r\nPage-Id: ") == len(pages)


def test_writes_small_payloads_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "tiny"),
        (2, "u", "tiny"),
        *((n, "u", "long enough") for n in (3, 3, None)),
    ]
    pages_df = make_local_df(
        spark, rows, "page_id long, url string, html string, payload int, id int"
    )
    write_archives(
        pages_df, str(tmp_path / "out"), min_revisit_bytes=5, archive_bytes=1
    )
    records_df = scan_archives(spark, str(tmp_path / "out"))
    records_df = records_df.selectExpr("headers['page-id']", "record_type")
    assert_same_rows(
        collect_tuples(records_df),
        [*((n, "response") for n in "1233"), (None, "revisit")],
    )
