"""Feature encoding: one-hot blocks for categorical columns plus raw numbers.

The encoding is fitted once, saved with the forest and applied unchanged to
training, held-out, live and streamed rows.  It has these parts:

* a vocabulary table (column_name, value, count, index): every non-NULL value
  of each categorical column on the fitting rows, most frequent first, ties
  broken by the text ascending.  It is built and stored as a distributed
  table: indices come from one global sort and per-partition offsets, so no
  task or driver ever holds a whole vocabulary;
* the block width of each column (its vocabulary size), a few integers;
* the place of each block in the vector, which follows from the widths.  MLlib's
  OneHotEncoder and VectorAssembler would name every slot in the table's schema,
  which then grows with the customer base; here a vector's schema has no slots.

Rows get their indices through the skew-aware join.  A value not in the
vocabulary, or NULL, gets index n of a block of width n, which one-hot
encoding drops, so unknown values are all zeros and scoring never fails on a
new card or merchant.  `encoding="mixed"` keeps distance, amount and age
numeric; `encoding="categorical"` one-hot encodes them too, as text values.
Vectors are sparse unless asked for otherwise: at most one slot per block is set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.runs import checkpoint_root
from .joins import card_join

CATEGORICAL = ("cc_num", "category", "merchant")
NUMERIC = ("distance", "amt", "age")
FEATURES = CATEGORICAL + NUMERIC


def has_numbers(columns=NUMERIC) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def encoding_columns(encoding: str, categorical=None) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """(one-hot columns, numeric columns) of an encoding.

    `categorical` replaces the default one-hot columns, for instance to leave
    the card number out when the customer base is very large.
    """
    base = tuple(categorical) if categorical is not None else CATEGORICAL
    if encoding == "mixed":
        return base, NUMERIC
    if encoding == "categorical":
        return base + NUMERIC, ()
    raise ValueError(f"unknown encoding {encoding!r}")


def stacked_values(rows: DataFrame, columns=CATEGORICAL, key: str = "trans_num") -> DataFrame:
    """One row per input row and categorical column: (key, column_name, value) as text."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return rows.selectExpr(key, f"stack({len(columns)}, {pairs}) AS (column_name, value)")


def value_counts(rows: DataFrame, columns=CATEGORICAL, by: tuple[str, ...] = ()) -> DataFrame:
    """(column_name, value, count) of every non-NULL value, also per value of the columns `by`."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return (rows.selectExpr(*by, f"stack({len(columns)}, {pairs}) AS (column_name, value)").where(F.col("value").isNotNull())
            .groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def vocabulary(train_rows: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """(column_name, value, count, index) of every non-NULL value, most frequent first."""
    return indexed_values(value_counts(train_rows, columns))


def indexed_values(counts: DataFrame) -> DataFrame:
    """Adds `index` to the (column_name, value, count) of each distinct value.

    Indices are positions in one global
    sort by (column_name, count desc, value): each sorted partition is counted
    per column, and a row's index is the number of rows of its column in
    earlier partitions plus its position in its own.  The sorted table is
    checkpointed first so that positions never change on recomputation.
    """
    checkpoint_root(counts.sparkSession)
    ordered = (counts.orderBy("column_name", F.col("count").desc(), "value")
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy("_part", "column_name").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return (ordered.join(F.broadcast(offsets), ["_part", "column_name"])
            .select("column_name", "value", "count",
                    (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("int").alias("index")))


@dataclass
class Encoding:
    """A fitted encoding: vocabulary table, block widths and the columns in vector order."""
    name: str
    vocabulary: DataFrame
    widths: dict[str, int]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    def block_widths(self) -> list[int]:
        return [self.widths[c] for c in self.categorical]

    def vector_width(self) -> int:
        return sum(self.block_widths()) + len(self.numeric)


_VECTOR = T.StructType([T.StructField("features", VectorUDT())])


def _vector(encoding: Encoding) -> Column:
    """Sparse vector of a row with indices, built by built-in functions.

    A vector is stored as the fields type (0 for sparse), size, indices and values;
    reading them as JSON makes them a vector column.  A missing number is NaN.
    """
    slot = lambda index, value: F.struct(index.cast("int").alias("i"), value.alias("v"))
    slots, offset = [], 0
    for c, width in zip(encoding.categorical, encoding.block_widths()):
        index = F.col(f"{c}_index")
        slots.append(F.when(index < width, slot(index + offset, F.lit(1.0))))
        offset += width
    for i, c in enumerate(encoding.numeric):
        slots.append(slot(F.lit(offset + i), F.coalesce(F.col(c).cast("double"), F.lit(float("nan")))))
    used = F.filter(F.array(*slots), lambda x: x.isNotNull() & (x["v"] != 0))
    fields = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(encoding.vector_width()).alias("size"),
                      F.transform(used, lambda x: x["i"]).alias("indices"), F.transform(used, lambda x: x["v"]).alias("values"))
    return F.from_json(F.to_json(F.struct(fields.alias("features"))), _VECTOR)["features"]


def _dense_vector(encoding: Encoding) -> Column:
    """The same vector with every slot listed, which is cheaper to build if there are few."""
    blocks = []
    for c, width in zip(encoding.categorical, encoding.block_widths()):
        index = F.col(f"{c}_index").cast("int")
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        blocks.append(F.slice(F.concat(zeros(index), F.array(F.lit(1.0)), zeros(width - index)), 1, width))
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in encoding.numeric]
    return array_to_vector(F.concat(*blocks, F.array(*numbers).cast("array<double>")))


def with_indices(encoding: Encoding, rows: DataFrame) -> DataFrame:
    """Adds `<column>_index` (double; width n for unknown or NULL) for each categorical column."""
    out = rows
    for c in encoding.categorical:
        lookup = (encoding.vocabulary.where(F.col("column_name") == c)
                  .select(F.col("value").alias(f"_{c}_key"), F.col("index").alias(f"_{c}_idx")))
        out = out.withColumn(f"_{c}_key", F.col(c).cast("string"))
        out = card_join(out, lookup, key=f"_{c}_key", how="left", dim_rows=encoding.widths[c])
        index = F.coalesce(F.col(f"_{c}_idx"), F.lit(encoding.widths[c])).cast("double")
        out = out.withColumn(f"{c}_index", index).drop(f"_{c}_key", f"_{c}_idx")
    return out


def with_places(encoding: Encoding, rows: DataFrame) -> DataFrame:
    """Adds `places`: the active slot of each one-hot block, -1 for unknown or NULL, then the numbers, NaN if missing."""
    places, offset = [], 0
    for c, width in zip(encoding.categorical, encoding.block_widths()):
        index = F.col(f"{c}_index")
        places.append(F.when(index < width, index + offset).otherwise(-1.0))
        offset += width
    places += [F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in encoding.numeric]
    return with_indices(encoding, rows).withColumn("places", F.array(*places))


def fit_encoding(train_rows: DataFrame | None, encoding: str = "mixed", categorical=None, numeric=None,
                 counts: DataFrame | None = None) -> Encoding:
    """Fit the vocabularies on the given (training-side) rows; `numeric` replaces the encoding's number columns.

    `counts` may hold their (column_name, value, count) already, and the rows are then not read.
    """
    categorical, numbers = encoding_columns(encoding, categorical)
    numeric = numbers if numeric is None else numeric
    vocab = indexed_values(value_counts(train_rows, categorical) if counts is None else counts).checkpoint()
    widths = {r["column_name"]: r["n"] for r in
              vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return Encoding(encoding, vocab, {c: int(widths.get(c, 0)) for c in categorical}, tuple(categorical), tuple(numeric))


def encode(encoding: Encoding, rows: DataFrame, dense: bool = False) -> DataFrame:
    """Adds `features`: one-hot blocks then the numeric columns as doubles; `dense` suits encodings of few slots."""
    return with_indices(encoding, rows).withColumn("features", _dense_vector(encoding) if dense else _vector(encoding))


def save_encoding(encoding: Encoding, path: str) -> None:
    """Write the vocabulary table and the block layout under `path`."""
    root = path.rstrip("/")
    spark = encoding.vocabulary.sparkSession
    encoding.vocabulary.write.mode("overwrite").parquet(f"{root}/vocabulary")
    layout = [(encoding.name, "categorical", c, i, encoding.widths[c]) for i, c in enumerate(encoding.categorical)]
    layout += [(encoding.name, "numeric", c, len(layout) + i, 1) for i, c in enumerate(encoding.numeric)]
    spark.createDataFrame(layout, "encoding string, kind string, column_name string, position int, width int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/layout")


def load_encoding(spark: SparkSession, path: str) -> Encoding:
    root = path.rstrip("/")
    layout = spark.read.parquet(f"{root}/layout").orderBy("position").collect()
    name = layout[0]["encoding"]
    categorical = tuple(r["column_name"] for r in layout if r["kind"] == "categorical")
    numeric = tuple(r["column_name"] for r in layout if r["kind"] == "numeric")
    widths = {r["column_name"]: int(r["width"]) for r in layout if r["kind"] == "categorical"}
    return Encoding(name, spark.read.parquet(f"{root}/vocabulary"), widths, categorical, numeric)
