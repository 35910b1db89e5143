"""Texts handed to numpy code in chunks of bounded size, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from wattline.llm.frames import column, unpacked

#: Bytes of text handled at once; one longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20


def chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `most` bytes of `text`, or of one row."""
    for batch in batches:
        start = held = 0
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def annotate(docs: DataFrame, text: str, fields: str, work: Callable, keep: list[str] | None = None,
             most: int = CHUNK_BYTES) -> DataFrame:
    """The rows (or their `keep` columns) with new `fields`, given as DDL.

    `work` gets the texts of a chunk as UTF-8 bytes, None for null, and the
    rows as an Arrow struct array; it returns one sequence for each field.
    """
    new, kept = StructType.fromDDL(fields), keep or docs.columns
    row = F.struct(*[column(c) for c in kept]).alias("row")
    # A text that the rows hold anyway is not sent beside them again.
    inside = kept.index(text) if text in kept and docs.schema[text].dataType == StringType() else None
    rows = docs.select(row) if inside is not None else docs.select(row, column(text).cast("binary").alias("text"))
    types = [to_arrow_type(f.dataType) for f in new]

    def with_text(batch):
        own = batch.column("row")
        return pa.RecordBatch.from_arrays([own, own.field(inside).cast(pa.binary())], names=["row", "text"])

    def run(batches):
        for part in chunks(batches if inside is None else map(with_text, batches), most):
            found = work(part.column("text").to_pylist(), part.column("row"))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), *[pa.array(v, type=t) for v, t in zip(found, types, strict=True)]],
                names=["row", *new.names])

    done = rows.mapInArrow(run, StructType([rows.schema["row"], *new.fields]))
    return unpacked(done, **{name: F.col(name) for name in new.names})
