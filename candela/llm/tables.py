"""Helpers shared by the corpus operators: written tables, joins, text slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.session import scratch_path

# A join side is broadcast only when its written copy is at most this large.
BROADCAST_BYTES = 32 << 20
# What Spark's hash table takes for each row besides the values.
ROW_OVERHEAD = 64
# Python works on slices of a batch with about this many bytes of text.
SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table under the shared checkpoint folder.

    Cuts the lineage: later steps read the files, whatever executors are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint if a hash table of its rows fits in ``limit`` bytes.

    The rows are counted first; ``row_bytes`` is the size of their values. Larger
    tables come back as they are, so that Spark joins them by a shuffle.
    """
    return F.broadcast(df) if df.count() * (row_bytes + ROW_OVERHEAD) <= limit else df


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each.

    A single longer text makes a slice of its own. In a column of lists, values count
    instead of bytes.
    """
    for batch in batches:
        held = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(held.type) else pc.binary_length
        sizes = pc.fill_null(length(held), 0).to_pylist()
        start = total = 0
        for row, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, row - start)
                start, total = row, 0
            total += size + 64
        if start < batch.num_rows:
            yield batch.slice(start)


def with_columns(batch: pa.RecordBatch, schema: pa.Schema, **columns) -> pa.RecordBatch:
    """``batch`` cast to ``schema``, with the named columns replaced or added."""
    arrays = []
    for field in schema:
        values = columns[field.name] if field.name in columns else batch.column(field.name)
        if not isinstance(values, (pa.Array, pa.ChunkedArray)):
            values = pa.array(values, type=field.type)
        arrays.append(values if values.type == field.type else values.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def output_schema(df: DataFrame, added: str = ""):
    """Spark and Arrow schema of ``df`` plus the ``added`` columns (DDL).

    An added column takes the place of one that ``df`` has under the same name.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    new = StructType.fromDDL(added) if added else StructType()
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    schema = StructType(kept + list(new))
    return schema, to_arrow_schema(schema)
