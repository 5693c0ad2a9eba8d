"""Shared pieces of the corpus operators: reading, storing and batching of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacehouse.session import new_run_dir

# Texts handed to per-document Python code at a time; bounds a worker's memory
# whatever the number of records Spark puts into one Arrow batch.
SLICE_BYTES = 8 << 20


# Bytes of ASCII punctuation, read as blanks where only words matter.
PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words without ASCII punctuation, in UTF-8."""
    return text.lower().encode().translate(PUNCTUATION).split()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared storage folder and read it back.

    Later steps then start from files that survive a lost executor.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the texts of `column` reach SLICE_BYTES; every row comes out once."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    first = total = 0
    for row, size in enumerate(sizes):
        if total and total + size > SLICE_BYTES:
            yield batch.slice(first, row - first)
            first, total = row, 0
        total += size
    if first < batch.num_rows:
        yield batch.slice(first)


def per_text(rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Run `function(id, text)` for each (id, text) row and collect the tuples it yields.

    Texts arrive as `str`, or as `bytes` when the column was cast to binary.
    """
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                out = [row for pair in zip(part.column(0).to_pylist(), part.column(1).to_pylist())
                       for row in function(*pair)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type)
                         for values, field in zip(zip(*out), arrow_schema)], schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of `docs` whose id is not in `dropped`; rows without an id stay."""
    gone = dropped.select(F.col(id_col).alias("_dropped_id")).distinct()
    return docs.join(gone, docs[id_col] == F.col("_dropped_id"), "left_anti")
