"""Helpers shared by the text operators: reading tables, cutting lineage and
running Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import work_root
from lakemart.sources.inputs import table_path

BATCH_ROWS = 1000
MOST_BROADCAST_ROWS = 100_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "pages"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, so
    that later steps, and tasks repeated after a lost executor, read it. The
    shuffle files that it took are freed at once."""
    work_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        conf.set(FREE_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, most_rows: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """A saved table of groups, broadcast in joins if its size allows."""
    return F.broadcast(df) if df.count() <= most_rows else df


def map_batches(df: DataFrame, schema: str,
                convert: Callable[[pa.RecordBatch], dict[str, object]]) -> DataFrame:
    """Apply ``convert`` to ``df`` in Arrow batches of at most ``BATCH_ROWS``
    rows; it returns the output columns by name, which are cast to ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                columns = convert(whole.slice(start, BATCH_ROWS))
                yield pa.RecordBatch.from_arrays(
                    [_column(columns[f.name], f.type) for f in fields],
                    schema=fields)

    return df.mapInArrow(run, schema)


def _column(values: object, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of a string column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()
