"""Tests for CSV ingestion. All input files, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import re

import pytest
from pyspark.sql import functions as F

from churnmart.operators.csv_lines import parse_archive
from churnmart.quality.file_gate import validate_files
from churnmart.schema import LINE_ARCHIVE
from churnmart.session import local_frame
from churnmart.sources.csv_files import (
    Deliveries,
    read_extract,
    read_multiline_extract,
    restore_files,
)
from tests.support import (
    HEADER,
    format_csv_line,
    format_csv_lines,
    get_query_plan,
    make_raw_customer,
    collect_sorted_rows,
    settings,
    write_csv,
)


def customers(prefix: str, count: int) -> list[dict]:
    return [make_raw_customer(f"{prefix}{i}") for i in range(count)]


def test_row_order_is_preserved_across_input_splits(spark, tmp_path):
    first_rows = customers("a", 150)
    second_rows = customers("b", 900)
    write_csv(tmp_path / "1.csv", format_csv_lines(first_rows))
    write_csv(
        tmp_path / "2.csv",
        format_csv_lines(second_rows, dict(reversed(HEADER.items()))),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        deliveries = Deliveries.under(spark, tmp_path)
        assert deliveries.text.rdd.getNumPartitions() > 20
        extract_df = deliveries.extract()
    expected = [
        (name, line_no, row["customer_id"])
        for name, rows in (("1.csv", first_rows), ("2.csv", second_rows))
        for line_no, row in enumerate(rows, start=2)
    ]
    actual = collect_sorted_rows(
        extract_df, "src_pos", "file_name", "line_no", "customer_id"
    )
    assert [row[1:] for row in actual] == expected


def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path
):
    write_csv(tmp_path / "north" / "x.csv", format_csv_lines([make_raw_customer("n")]))
    reversed_header = dict(reversed(HEADER.items()))
    write_csv(
        tmp_path / "south" / "x.csv",
        format_csv_lines([make_raw_customer("s")], reversed_header),
    )
    actual = collect_sorted_rows(
        read_extract(spark, tmp_path), "src_pos", "line_no", "customer_id"
    )
    assert actual == [(2, 2, "n"), (4, 2, "s")]


def test_files_are_identified_and_ordered_by_relative_path(spark, tmp_path):
    names = ["1/b.csv", "2/a.csv", "east/x.csv", "west/x.csv"]
    for name in names:
        write_csv(
            tmp_path / name,
            format_csv_lines([make_raw_customer("same", contract=name)]),
        )
    for path in (tmp_path, f"{tmp_path}/*/*.csv"):
        validation_df = validate_files(Deliveries.under(spark, path).parsed_lines())
        assert collect_sorted_rows(validation_df, "file_name", "accepted") == [
            (name, True) for name in names
        ]
    for reader in (read_extract, read_multiline_extract):
        assert [
            row[1]
            for row in collect_sorted_rows(
                reader(spark, tmp_path), "src_pos", "contract"
            )
        ] == names
    assert collect_sorted_rows(
        read_extract(spark, tmp_path / names[0]), "file_name"
    ) == [("b.csv",)]


def test_headers_are_read_without_full_file_scan(spark, tmp_path):
    header, line = format_csv_lines([make_raw_customer("a")])
    compressed = gzip.compress(
        "\n".join([header, *(f"{n}{line}" for n in range(50_000))]).encode(), 1
    )
    (tmp_path / "cut off.csv.gz").write_bytes(compressed[:-100])
    deliveries = Deliveries.under(spark, tmp_path)
    assert deliveries.any_usable()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        deliveries.text.count()


def test_parsed_lines_support_column_pruning(spark, tmp_path):
    extract_df = read_extract(
        spark, write_csv(tmp_path / "a.csv", format_csv_lines(customers("a", 3)))
    )
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(extract_df.select("tenure"), "formatted")
    )
    assert "tenure" in read_schema and "contract" not in read_schema


def test_byte_order_mark_is_handled_consistently_in_archive_and_on_disk(
    spark, tmp_path
):
    header, line = format_csv_lines([make_raw_customer("a")])
    archive_df = local_frame(
        spark, [("x", 1, "\ufeff" + header), ("x", 2, line)], LINE_ARCHIVE.ddl
    )
    restore_files(archive_df, tmp_path / "csv")
    for lines_df in (
        parse_archive(archive_df),
        Deliveries.under(spark, tmp_path / "csv").parsed_lines(),
    ):
        assert collect_sorted_rows(
            validate_files(lines_df), "file_name", "data_lines", "accepted"
        ) == [("x", 1, True)]


def test_reads_windows_exports_and_gzip_files(spark, tmp_path):
    header, line = format_csv_lines([make_raw_customer("007", streaming_movies="last")])
    write_csv(tmp_path / "windows.csv", ["\ufeff" + header, line], line_break="\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"{header}\n{line}".encode())
    )
    actual = collect_sorted_rows(
        read_extract(spark, tmp_path), "defect", "customer_id", "streaming_movies"
    )
    assert actual == [(None, "007", "last")] * 2


def test_malformed_lines_and_files_do_not_affect_valid_rows(spark, tmp_path):
    header, line = format_csv_lines([make_raw_customer("good")])
    write_csv(tmp_path / "a.csv", [header, '"' + line, line + ",", "", line])
    write_csv(tmp_path / "b.csv", [header.replace("Churn", "churn"), line])
    assert collect_sorted_rows(
        read_extract(spark, tmp_path), "file_name", "line_no", "defect"
    ) == [
        ("a.csv", 2, "malformed_line"),
        ("a.csv", 3, "malformed_line"),
        ("a.csv", 5, None),
        ("b.csv", 1, "unusable_file"),
        ("b.csv", 2, "unusable_file"),
    ]


def test_large_file_is_restored_as_part_files_and_read_as_one_file(spark, tmp_path):
    lines = [
        ("big 100%.csv", n, line)
        for n, line in enumerate(format_csv_lines(customers("c", 60)), 1)
    ]
    sparse_lines = [(name, 2**line_no, line) for name, line_no, line in reversed(lines)]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        restore_files(
            local_frame(spark, sparse_lines, LINE_ARCHIVE.ddl), tmp_path / "csv"
        )
    assert len(list(tmp_path.glob("csv/*/part-*"))) == 13
    extract_df = read_extract(spark, tmp_path / "csv").withColumn(
        "line", F.concat_ws(",", *HEADER)
    )
    assert collect_sorted_rows(extract_df, "file_name", "line_no", "line") == lines[1:]


def test_multiline_read_preserves_quoted_line_breaks(spark, tmp_path):
    payment_method = 'By "post",\nmonthly'
    row = make_raw_customer("b", payment_method=payment_method)
    quoted_record = ",".join(
        '"' + row[name].replace('"', '""') + '"' for name in HEADER
    )
    write_csv(
        tmp_path / "1.csv", [*format_csv_lines([make_raw_customer("c")]), quoted_record]
    )
    write_csv(tmp_path / "2.csv", format_csv_lines([make_raw_customer("a")]))
    extract_df = read_multiline_extract(spark, tmp_path)
    assert collect_sorted_rows(
        extract_df, "src_pos", "customer_id", "payment_method"
    ) == [
        (1, "c", "Credit card"),
        (2, "b", payment_method),
        (3, "a", "Credit card"),
    ]


def test_multiline_read_fails_on_record_with_missing_fields(spark, tmp_path):
    path = write_csv(tmp_path / "short.csv", [format_csv_line(HEADER.values()), "a,No"])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_multiline_extract(spark, path)
