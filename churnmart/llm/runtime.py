"""Runtime helpers for the corpus operators: worker setup, row keys, joins and shared file access."""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnmart.llm.arrays import SLICE_BYTES
from churnmart.operators.columns import prevent_inlining, temp_column_name
from churnmart.operators.joins import lookup_join
from churnmart.operators.sizing import SizedFrame
from churnmart.session import built_once, new_workspace
from churnmart.sources.files import Folder

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers and limit the Arrow batch size.

    A default-sized batch of text grows to hundreds of megabytes when tokenized, so a smaller
    limit is applied unless the session already sets one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    _ship_library()


@built_once
def _ship_library() -> None:
    spark = SparkSession.active()
    package = Path(__file__).resolve().parents[1]
    if not package.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package.rglob("*.py"):
            zip_file.write(module, module.relative_to(package.parent))
    folder = Folder(spark, new_workspace(spark, "library"))
    name = f"{uuid.uuid4().hex}.zip"
    folder.write_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{name}")


def row_key() -> dict[str, Column]:
    """Return non-null key columns that distinguish documents even with null or duplicate ids."""
    return {"row_id": id_or_last(), "text_hash": F.xxhash64("text")}


def id_or_last(column: str = "doc_id") -> Column:
    """Cast the id to bigint, replacing null with the maximum value so that it sorts last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def left_join_results(
    df: DataFrame,
    keys: Mapping[str, Column],
    results: DataFrame | SizedFrame,
    spread_by: str = "doc_id",
) -> DataFrame:
    """Left-join ``results`` on computed keys, overwriting same-named non-key columns in ``df``.

    Pass group-level results as a ``SizedFrame``. They are then broadcast if small enough;
    otherwise, skewed keys are salted by ``spread_by``.
    """
    columns = (
        results.frame.columns if isinstance(results, SizedFrame) else results.columns
    )
    temp_names = {name: temp_column_name(name) for name in columns}
    join_keys = [temp_names[name] for name in keys]
    keyed = df.withColumns(dict(zip(join_keys, keys.values())))
    if isinstance(results, SizedFrame):
        lookup = results.derive(lambda frame: frame.toDF(*temp_names.values()))
        joined = lookup_join(keyed, lookup, join_keys, spread_by)
    else:
        joined = keyed.join(results.toDF(*temp_names.values()), join_keys, "left")
    result_columns = {
        name: F.col(temp_names[name]) for name in columns if name not in keys
    }
    return joined.withColumns(result_columns).drop(*temp_names.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_name = temp_column_name("result")
    df = df.withColumn(temp_name, prevent_inlining(struct_col))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


class SharedFile:
    """A file that Python tasks read or write directly, on any file system PyArrow supports."""

    def __init__(self, uri: str):
        if local_match := re.match(r"file:/*(/.*)|(/.*)", uri):
            self._store = fs.LocalFileSystem(use_mmap=True)
            self._path = local_match[1] or local_match[2]
        else:
            self._store, self._path = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", uri)
            )

    def create(self) -> pa.NativeFile:
        return self._store.open_output_stream(self._path, compression=None)

    def open(self) -> pa.NativeFile:
        """Open for random access. Files on a mounted file system are memory-mapped."""
        return self._store.open_input_file(self._path)

    def delete(self) -> None:
        self._store.delete_file(self._path)
