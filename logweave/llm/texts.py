"""Running text functions over whole documents, and keeping intermediate tables.

Text work runs in Arrow batches on the executors.  Every result row carries its
input row in one struct column, so no result column can clash with a column of
the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logweave.session import scratch_folder

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
    "array<binary>": pa.list_(pa.binary()),
}

# Texts turned into Python strings at a time; bounds a worker's memory.
SLICE = 256


def score_texts(docs: DataFrame, make: Callable[[], Callable], fields: dict[str, str],
                carry: Iterable[str] | None = None, text: str | Column = "text") -> DataFrame:
    """One row per document: ``row`` (the columns ``carry``, all by default) and ``fields``.

    ``make()`` runs once per task and returns the function that turns one text
    (``None`` for null) into a tuple of the values of ``fields``.  ``text`` may
    be a struct instead of a text column; the function then gets a dictionary.
    """
    names = list(docs.columns if carry is None else carry)
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                         (F.col(text).cast("string") if isinstance(text, str) else text).alias("text"))
    carried = text if isinstance(text, str) and text in names and dict(docs.dtypes)[text] == "string" else None
    if carried:
        source = source.select("row")  # the text is sent once
    schema = StructType([StructField("row", source.schema["row"].dataType),
                         *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in fields.items()))])
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                given = part.column(0).field(carried) if carried else part.column(1)
                values = zip(*map(score, given.to_pylist()), strict=True)
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["row", *fields])

    return source.mapInArrow(run, schema)


def summarise_texts(docs: DataFrame, run: Callable[[Iterator[str | None]], Iterable[tuple]],
                    fields: dict[str, str], text: str = "text") -> DataFrame:
    """Rows that ``run`` makes from all texts of a task, such as partial counts.

    ``run`` gets an iterator of texts (``None`` for null) and yields tuples of
    the values of ``fields``.
    """
    columns = [F.col(text).cast("string").alias("text")]
    return summarise(docs.select(*columns), lambda rows: run(t for (t,) in rows), fields)


def summarise(rows: DataFrame, run: Callable[[Iterator[tuple]], Iterable[tuple]],
              fields: dict[str, str], batch_rows: int = 10_000) -> DataFrame:
    """Rows that ``run`` makes from an iterator over all rows (tuples) of a task."""
    types = [ARROW_TYPES[t] for t in fields.values()]

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, SLICE).columns), strict=True)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(v, t) for v, t in zip(zip(*out, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=list(fields))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for row in run(every(batches)):
            out.append(row)
            if len(out) >= batch_rows:
                yield pack(out)
                out = []
        if out:
            yield pack(out)

    return rows.mapInArrow(mapped, ", ".join(f"{k} {v}" for k, v in fields.items()))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int, fold: int):
    """Column: does the document belong to the held-out fold?  False for a null id."""
    remainder = F.crc32(F.col(doc_id).cast("string")) % folds
    return F.coalesce(remainder == fold, F.lit(False))


def some_labels(labels: DataFrame, label: str, doc_id: str, most: int) -> DataFrame:
    """At most ``most`` rows ``id, label`` with label 0 or 1, chosen by a hash of the id.

    Small enough to go to every executor, so that texts need not move to meet
    their labels.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    return F.broadcast(known.orderBy(F.xxhash64("id"), "id", "label").limit(most))


def only_ids(docs: DataFrame, ids: DataFrame, doc_id: str, bits: int = 1 << 26) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, which may be large.

    Both sides are shuffled by id at every size, but few texts in vain: a table
    of ``bits`` bits (8 MB), marked by hashes of the ids, goes to all executors
    first and holds back most texts that match no id.
    """
    slot = F.pmod(F.xxhash64(doc_id), F.lit(bits))
    marks = ids.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = docs.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("bucket")).where(
        F.getbit(byte, (place % 8).cast("int")) == 1)
    # An inner join, as a semi-join would be moved before the check of the bits.
    return likely.join(ids.select(doc_id).distinct().hint("merge"), doc_id).select(docs.columns)
