"""Tests for CSV exports, stored tables and temporary checkpoints."""

import csv
import gzip
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from paysieve.jobs.landing import land_exports
from paysieve.schema import RAW_COLUMNS
from paysieve.sources import csv_exports, scratch
from paysieve.sources.tables import RowCountError, StoredTable, read_table
from tests.building import frame, payment, values, write_csv
from tests.comparing import assert_same_rows

CSV_HEADER = ",".join(RAW_COLUMNS)
EMPTY_TRAILING_FIELDS = "," * 10


def test_csv_round_trip_across_file_layouts(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2k")
    rng = random.Random(1)
    # Synthetic values containing characters that need CSV escaping.
    rows = [
        {
            name: "".join(rng.choices('0a é,"\\\t', k=rng.randrange(5)))
            for name in RAW_COLUMNS
        }
        for _ in range(300)
    ]
    layouts = {
        "plain.csv": (open, "utf-8", csv.QUOTE_MINIMAL, RAW_COLUMNS),
        "with mark.csv": (open, "utf-8-sig", csv.QUOTE_ALL, RAW_COLUMNS[::-1]),
        "packed.csv.gz": (
            gzip.open,
            "utf-8",
            csv.QUOTE_MINIMAL,
            ("note_raw", *RAW_COLUMNS),
        ),
    }
    for name, (opener, encoding, quoting, columns) in layouts.items():
        with opener(tmp_path / name, "wt", encoding=encoding, newline="") as file:
            writer = csv.writer(file, quoting=quoting)
            writer.writerow(column.removesuffix("_raw").upper() for column in columns)
            writer.writerows(
                [row.get(column, "extra") for column in columns] for row in rows
            )
    expected = [tuple(value or None for value in row.values()) for row in rows]
    assert_same_rows(
        csv_exports.read_csv_exports(spark, str(tmp_path)).collect(), expected * 3
    )
    for size in (5, 150):
        expected_preview = [
            (name, row_no, *row)
            for name in layouts
            for row_no, row in enumerate(expected[:size], start=1)
        ]
        assert_same_rows(
            csv_exports.preview_csv_exports(spark, str(tmp_path), size).collect(),
            expected_preview,
        )


def test_file_audit_accounts_for_every_line(spark, tmp_path):
    # Synthetic exports with deliberately malformed lines and headers.
    long_field = '"' + 'x""' * 20_000 + '"'
    valid_lines = [
        f"a,b{EMPTY_TRAILING_FIELDS}",
        f"a,b{EMPTY_TRAILING_FIELDS}",
        f"a\rb,c{EMPTY_TRAILING_FIELDS}",
        CSV_HEADER,
        f"{long_field},b{EMPTY_TRAILING_FIELDS}",
    ]
    malformed_lines = [
        f"a{EMPTY_TRAILING_FIELDS}",
        f"a,b,c{EMPTY_TRAILING_FIELDS}",
        f'a"a,b{EMPTY_TRAILING_FIELDS}',
        f'"a"a,b{EMPTY_TRAILING_FIELDS}',
        f'"a,b{EMPTY_TRAILING_FIELDS}',
        f' "a",b{EMPTY_TRAILING_FIELDS}',
        " ",
    ]
    exports = {
        "mixed+1%.csv": [CSV_HEADER, "", *valid_lines, *malformed_lines],
        "only_header.csv": [CSV_HEADER],
        "lacks_a_column.csv": [
            CSV_HEADER.replace("time_raw", "hour"),
            f"a,b{EMPTY_TRAILING_FIELDS}",
            "",
        ],
        "doubles_a_column.csv": [f"{CSV_HEADER},Date", f"a,b,c{EMPTY_TRAILING_FIELDS}"],
        "late_header.csv": ["", CSV_HEADER, f"a,b{EMPTY_TRAILING_FIELDS}"],
    }
    for name, lines in exports.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    classified_df = csv_exports.classify_lines(
        csv_exports.read_export_lines(spark, str(tmp_path))
    )
    outcomes_df = csv_exports.count_line_outcomes(classified_df)
    assert {
        row[0]: row[1:] for row in csv_exports.audit_files(outcomes_df).collect()
    } == {
        "mixed+1%.csv": (True, 13, 1, 7, 5),
        "only_header.csv": (True, 0, 0, 0, 0),
        "lacks_a_column.csv": (False, 2, 1, 1, 0),
        "doubles_a_column.csv": (False, 1, 0, 1, 0),
        "late_header.csv": (False, 2, 0, 2, 0),
    }
    assert sorted(
        values(csv_exports.get_malformed_lines(outcomes_df), "line_text")
    ) == sorted(malformed_lines)


def test_archive_audit_matches_landing_audit_with_crlf_and_repeated_headers(
    spark, tmp_path
):
    lines = [
        f"{line}\r"
        for line in (
            CSV_HEADER,
            f'a,b{EMPTY_TRAILING_FIELDS}"quoted"',
            "",
            CSV_HEADER,
            f"c,d{EMPTY_TRAILING_FIELDS}plain",
            "short",
        )
    ]
    (tmp_path / "crlf.csv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    landed_df = land_exports(
        spark, str(tmp_path / "crlf.csv"), str(tmp_path / "output"), expected_rows=3
    )
    assert sorted(values(landed_df, "laundering_type_raw")) == [
        "laundering_type_raw",
        "plain",
        "quoted",
    ]
    assert_same_rows(
        csv_exports.read_csv_exports(spark, str(tmp_path / "crlf.csv")).collect(),
        landed_df.collect(),
    )

    numbered_lines = [("crlf.csv", *line) for line in enumerate(lines)]
    archived_df = csv_exports.read_archived_lines(
        frame(
            spark, numbered_lines, "file_name STRING, line_no BIGINT, line_text STRING"
        )
    )
    audit_df = csv_exports.audit_files(
        csv_exports.count_line_outcomes(csv_exports.classify_lines(archived_df))
    )
    stored_audit_df = read_table(spark, str(tmp_path / "output"), "export_audit")
    assert (
        audit_df.collect()
        == stored_audit_df.collect()
        == [("crlf.csv", True, 5, 1, 1, 3)]
    )


def test_reads_nested_multipart_and_single_file_exports(spark, tmp_path):
    write_csv(tmp_path / "may" / "payments.csv", [payment("A")])
    write_csv(tmp_path / "june" / "payments.csv", [payment("B")])
    write_csv(tmp_path / "file_name=large%3A1" / "piece-1", [payment("C")])
    (tmp_path / "file_name=large%3A1" / "piece-2").write_text(
        ",".join(payment("D").values())
    )
    rows = values(
        csv_exports.preview_csv_exports(spark, str(tmp_path)),
        "sender_account_raw",
        "file_name",
        "row_no",
    )
    assert sorted(rows) == [
        ("A", "may/payments.csv", 1),
        ("B", "june/payments.csv", 1),
        ("C", "large:1", 1),
        ("D", "large:1", 2),
    ]
    single_file_df = csv_exports.read_export_lines(
        spark, str(tmp_path / "may" / "payments.csv")
    )
    assert values(single_file_df, "file_name") == ["payments.csv"] * 2


def test_replace_can_read_from_target_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert sorted(values(read_table(spark, str(tmp_path), "numbers"), "id")) == [
        10,
        11,
        12,
    ]
    assert sorted(values(table.read(as_of=1), "id")) == [0, 1, 2]


def test_read_table_rejects_ambiguous_table_name(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    StoredTable(spark, str(tmp_path / "numbers")).replace(spark.range(2))
    with pytest.raises(ValueError, match="twice"):
        read_table(spark, str(tmp_path), "numbers")


def test_failed_write_preserves_table_and_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3), tag="good")
    with pytest.raises(RowCountError):
        table.replace(spark.range(5), expected_rows=4)
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            spark.range(5).selectExpr("IF(id < 4, id, raise_error('on purpose')) AS id")
        )
    assert (table.read().count(), table.tag, len(table.superseded_folders())) == (
        3,
        "good",
        2,
    )
    assert (tmp_path / "notes.txt").exists()


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    schema = "week INT, value STRING"
    table = StoredTable(spark, str(tmp_path), partition_by="week")
    table.replace(
        frame(spark, [(1, "kept"), (2, "old"), (3, "gone"), (None, "kept")], schema)
    )
    table.replace(frame(spark, [(2, "new")], schema), {"2", "3"})
    for _ in range(2):
        table.append(frame(spark, [(1, "once")], schema), version=3)
    assert_same_rows(
        table.read().collect(), [(1, "kept"), (1, "once"), (2, "new"), (None, "kept")]
    )
    assert table.partitions(after=1) == {"1", "2"}
    assert values(table.read({"1"}, after=2), "value") == ["once"]
    assert table.read({"3"}).isEmpty()


def test_checkpoints_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        checkpoint = scratch.Checkpoint(spark.range(4), total="sum(id)")
        file = Path(urlparse(checkpoint.frame.inputFiles()[0]).path)
        assert (checkpoint.rows, checkpoint.figures["total"], file.exists()) == (
            4,
            6,
            True,
        )
        assert file.is_relative_to(urlparse(scratch.get_checkpoint_folder(spark)).path)
    assert not file.exists()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_fingerprint_is_stable_until_files_change(spark, tmp_path):
    write_csv(tmp_path / "first.csv", [payment()])
    original_fingerprint = csv_exports.folder_fingerprint(spark, str(tmp_path))
    assert csv_exports.folder_fingerprint(spark, str(tmp_path)) == original_fingerprint
    write_csv(tmp_path / "second.csv", [payment()])
    assert csv_exports.folder_fingerprint(spark, str(tmp_path)) != original_fingerprint
