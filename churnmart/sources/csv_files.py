"""Read CSV deliveries in file order and restore archived lines to files.

A delivery is either a single file or a ``file_name=<name>/`` directory of sequentially numbered
``part-`` files, which lets large deliveries be written in parallel. Its name is its path relative
to the input directory, excluding ``key=value`` partition directories. Deliveries are ordered by
name. Large files are read in parallel splits, and the text is scanned only once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from churnmart.errors import RejectedInputError
from churnmart.operators.cleaning import normalize_columns
from churnmart.operators.csv_lines import extract_from_lines, parse_lines, with_layout
from churnmart.operators.joins import lookup_join
from churnmart.operators.ranking import number_rows, running_total
from churnmart.operators.sizing import SizedFrame, checkpoint_and_measure
from churnmart.schema import CUSTOMER_COLUMNS
from churnmart.session import local_frame, repartition_evenly, materialize
from churnmart.sources.files import Folder

_LINES_PER_RUN = 1000
_SPLIT_KEY = ("file_no", "split_start")
_PART_FILE_PATTERN = r"(/file_name=([^/]+))/part-([0-9]+)[^/]*\z"
_GLOB_CHARACTER = r"[{}\[\]*?\\]"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Setting both sizes to 1 TB prevents Spark from splitting files or combining them in a partition.
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.adaptive.enabled": "false",
}

# Spark's directory name placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class NoUsableFileError(RejectedInputError):
    """No delivered file has a header with all required columns."""


@dataclass(frozen=True)
class Deliveries:
    """CSV files with parsed headers.

    ``files`` has one row per ``path``, with a ``file_no`` and the delivery's ``file_name`` and
    ``layout``.
    """

    text: DataFrame
    files: SizedFrame

    @classmethod
    def under(
        cls, spark: SparkSession, path: str, only: Sequence[str] = ()
    ) -> Deliveries:
        """Open a file, directory or glob, optionally restricted to the paths in ``only``."""
        paths = list(only or [str(path)])
        files_df = _first_line_layouts(spark, paths).select(
            "path",
            _delivery_name(spark, path).alias("file_name"),
            F.first("layout").over(_delivery_window()).alias("layout"),
        )
        indexed_df = files_df.withColumn("file_no", F.monotonically_increasing_id())
        return cls(_read_text(spark, paths), checkpoint_and_measure(indexed_df))

    def any_usable(self) -> bool:
        return not self.files.frame.filter("layout.usable").isEmpty()

    def parsed_lines(self) -> DataFrame:
        """Parse each line using its file's header and add its source position, ``src_pos``.

        The scan assigns sequential IDs within each split, and per-split offsets convert them to
        positions without sorting the lines. The IDs depend on how Spark assigns splits to tasks,
        so the lines are materialized to keep them stable. Using Parquet lets downstream steps
        benefit from column pruning.
        """
        indexed_df = self.text.withColumn("serial", F.monotonically_increasing_id())
        # Spark packs the largest files together, causing skew unless there are many tasks per core.
        lines_df = repartition_evenly(
            indexed_df, F.expr(f"serial DIV {_LINES_PER_RUN}"), waves=3
        )
        joined_df = lookup_join(
            lines_df, self.files, ["path"], "split_start", keys_from=self.text
        )
        parsed_df = materialize(parse_lines(joined_df.drop("path")), "lines")
        offsets = _split_offsets(parsed_df, self.files)
        return lookup_join(
            parsed_df, offsets, _SPLIT_KEY, spread_by="serial"
        ).selectExpr(
            "serial + to_src_pos AS src_pos",
            "serial + to_line_no AS line_no",
            "serial + to_line_no = 1 AS is_header",
            *parsed_df.drop(*_SPLIT_KEY, "serial").columns,
        )

    def extract(self) -> DataFrame:
        """Return ``src_pos, file_name, line_no, raw_line, defect`` and the 21 raw columns.

        See :func:`churnmart.operators.csv_lines.extract_from_lines`.
        """
        return extract_from_lines(self.parsed_lines())


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob as a single extract for loading.

    Raises:
        NoUsableFileError: all files are empty or missing columns. Only headers have been read.
    """
    deliveries = Deliveries.under(spark, path)
    if not deliveries.any_usable():
        raise NoUsableFileError(
            f"no file in {path} has a header with all required columns"
        )
    return deliveries.extract()


def read_multiline_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with multiline quoted fields, returning ``src_pos`` and the raw columns.

    These files are not splittable, so each is read by one task, and an unbalanced quote cannot be
    isolated to one line. The read therefore fails on malformed records or mismatched headers.

    Raises:
        NoUsableFileError, MissingColumnsError: the files are empty or missing columns.
    """
    if _read_text(spark, [str(path)]).isEmpty():
        raise NoUsableFileError(f"no file in {path} has a header")
    reader = spark.read.options(
        recursiveFileLookup=True, enforceSchema=False, mode="FAILFAST"
    )
    raw_df = reader.csv(str(path), header=True, multiLine=True, escape='"').withColumns(
        {
            "path": F.col("_metadata.file_path"),
            "serial": F.monotonically_increasing_id(),
        }
    )
    # Materialize all columns, because Spark skips field count validation when columns are pruned.
    indexed_df = materialize(normalize_columns(raw_df), "records").select(
        _delivery_name(spark, path).alias("file_name"),
        "path",
        "serial",
        *CUSTOMER_COLUMNS,
    )
    order_by = ["file_name", "path", "serial"]
    return number_rows(indexed_df, [], order_by, "src_pos").drop(*order_by)


def list_paths(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Recursively list each file's ``path`` in batch or streaming mode without opening files."""
    file_reader = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return file_reader.load(paths).select(F.col("_metadata.file_path").alias("path"))


def find_delivery_paths(files_df: DataFrame) -> list[str]:
    """Return the paths of deliveries whose first or only file is in a :func:`list_paths` batch.

    Each delivery is found exactly once, regardless of how its files are split across batches. The
    collected list is no larger than Spark's own file index for those files.
    """
    is_part_file = _part_number().isNotNull()
    first_files_df = files_df.filter(~is_part_file)
    if delivery_dirs := _literal_paths(
        files_df.filter(is_part_file).select(_delivery_path()).distinct()
    ):
        grouped_parts = list_paths(files_df.sparkSession.read, delivery_dirs).groupBy(
            _delivery_path()
        )
        first_parts_df = grouped_parts.agg(
            F.min(F.struct(_part_number(), "path"))["path"].alias("path")
        )
        first_files_df = first_files_df.union(
            files_df.join(first_parts_df, "path", "semi")
        )
    return _literal_paths(first_files_df.select(_delivery_path()))


def restore_files(
    archive_df: DataFrame, path: str, group_by: Sequence[str] = ()
) -> None:
    """Write a table of ``file_name, line_no, raw_line`` back out as CSV deliveries under ``path``.

    Range partitioning balances the tasks even when delivery sizes are skewed. ``group_by`` columns
    become parent partition directories and must be constant within a delivery.
    """
    partition_cols = [*group_by, "file_name"]
    (
        archive_df.repartitionByRange(*partition_cols, "line_no")
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .text(str(path))
    )


def _read_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text lines with their source file path and split offset."""
    return spark.read.text(paths, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_line"),
    )


def _first_line_layouts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read only the first line of each file and parse it as a header.

    A separate session configures one task per file without affecting other jobs. With ``limit(1)``,
    each task reads one line, and an observation upstream of the limit collects them all. Each
    layout is no larger than the metadata Spark already holds for the file.
    """
    header_session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_conf | _TASK_PER_FILE_SETTINGS).items():
        header_session.conf.set(key, value)
    header_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = with_layout(
        _read_text(header_session, paths).withColumnRenamed("raw_line", "header")
    )
    observation = Observation()
    observed_df = lines_df.observe(
        observation, F.collect_set(F.struct(*lines_df.columns)).alias("lines")
    )
    observed_df.limit(1).write.format("noop").mode("overwrite").save()
    headers = [
        row.asDict(True).values()
        for row in observation.get["lines"]
        if row.split_start == 0
    ]
    return local_frame(spark, headers, lines_df.schema.toDDL())


def _split_offsets(indexed_df: DataFrame, files: SizedFrame) -> SizedFrame:
    """Compute per-split offsets that convert a line's ``serial`` to ``line_no`` and ``src_pos``.

    Each row has only four numbers, so the result can be broadcast even for a million splits.
    """
    stats_df = indexed_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    splits = checkpoint_and_measure(
        stats_df.join(files.frame.drop("layout"), "file_no")
        .withColumn("piece", _part_number())
        .withColumn(
            "to_line_no", F.sum("lines").over(_delivery_window()) - F.col("last")
        )
    )
    order_by = ["file_name", "piece", "path", "split_start"]
    cumulative_df = running_total(splits, [], order_by, F.col("lines"), "through")
    offsets_df = cumulative_df.selectExpr(
        *_SPLIT_KEY, "to_line_no", "through - last AS to_src_pos"
    )
    return (
        SizedFrame(offsets_df, splits.size_bytes)
        if splits.is_small
        else checkpoint_and_measure(offsets_df)
    )


def _delivery_window() -> WindowSpec:
    """Return a window partitioned by delivery and ordered by part file and split offset."""
    return Window.partitionBy(_delivery_path()).orderBy(
        _part_number(), "path", "split_start"
    )


def _delivery_path() -> Column:
    return F.regexp_replace("path", _PART_FILE_PATTERN, "$1")


def _part_number() -> Column:
    return F.regexp_extract("path", _PART_FILE_PATTERN, 3).try_cast("bigint")


def _delivery_name(spark: SparkSession, input_path: str) -> Column:
    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    base_path = re.sub(rf"[^/]*{_GLOB_CHARACTER}.*", "", str(input_path)) or "."
    depth = Folder(spark, base_path).depth
    prefix_pattern = rf"^[^:]+:(?://[^/]*)?/(?:[^/]+/){{0,{depth}}}"
    path = percent_decode(F.col("path"))
    relative_path = F.regexp_replace(
        F.regexp_replace(path, _PART_FILE_PATTERN, "/"), prefix_pattern, ""
    )
    partition_value = F.nullif(
        F.regexp_extract(path, _PART_FILE_PATTERN, 2), F.lit(_HIVE_DEFAULT_PARTITION)
    )
    return F.concat_ws(
        "",
        F.regexp_replace(relative_path, "[^/]*=[^/]*/", ""),
        percent_decode(partition_value),
    )


def _literal_paths(uris_df: DataFrame) -> list[str]:
    """Collect a column of URIs as decoded paths with glob characters escaped."""
    return [
        re.sub(_GLOB_CHARACTER, r"\\\g<0>", unquote(uri))
        for (uri,) in uris_df.collect()
    ]
