"""Writing job outputs, and reading them back: parquet tables and CSV files with a header.

Each write goes to a fresh folder (see :func:`pitwall.session.new_output_dir`)
unless the caller names one, and the written table is read back, so later
stages start from stored data instead of recomputing the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import NULL_TOKEN
from pitwall.session import new_output_dir

#: Cells that stand for a missing value in CSV files of the usual data tools, besides empty ones.
MISSING_CELLS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as parquet to a new folder ``path`` (an existing one is an error)."""
    df.write.mode("errorifexists").parquet(path)


def stored(spark: SparkSession, df: DataFrame, job: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as parquet (to ``path`` or a fresh folder for ``job``) and return the stored table."""
    out = path or new_output_dir(spark, job)
    write_table(df, out)
    return spark.read.parquet(out)


def materialized(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as parquet under the shared folder and read back.

    Cuts the lineage like ``checkpoint()``, with columnar, compressed files that
    later stages read with column pruning.
    """
    spark = df.sparkSession
    out = new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_csv(df: DataFrame, path: str, file_per: str | None = None) -> None:
    """Write ``df`` as CSV with a header; quotes inside cells are doubled, nulls are empty cells, spaces stay.

    With ``file_per`` the rows of each value of that column become one file, in a
    folder ``<column>=<value>``, and the column is left out of it.
    """
    cells = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    if file_per:
        cells = cells.repartition(file_per)
    (
        cells.write.mode("errorifexists")
        .partitionBy(*[file_per] * bool(file_per))
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, null_tokens: Sequence[str] = (NULL_TOKEN, *MISSING_CELLS)) -> DataFrame:
    """CSV files with a header; every column is text and bound by its name.

    Cells that read exactly like one of ``null_tokens`` are null, as are empty ones.
    """
    cells = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return cells.select(*[F.when(~F.col(f"`{c}`").isin("", *null_tokens), F.col(f"`{c}`")).alias(c) for c in cells.columns])


def read_csv_files(spark: SparkSession, path: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """All CSV files below ``path``, each with a header of its own, read in one job.

    Returns two tables. The first has one row per file: ``file`` and ``names``, the
    column names of its header in their order. The second has one row per line after the header: ``file``
    and ``columns`` as text, found by name wherever they stand; null where the
    file has no such column or the line no such cell. Headers are one line each,
    cells may span lines. An empty file gives no row.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    first = (F.col("_metadata.file_block_start") == 0).alias("begins")
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("file"), first, F.monotonically_increasing_id().alias("at"), "value")
    headers = materialized(lines.where("begins").groupBy("file").agg(F.min_by("value", "at").alias("header")), "csv_headers")
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    places = [f"_c{i}" for i in range(width)]
    row = ", ".join(f"{p} string" for p in places)
    parsed = F.from_csv("header", F.lit(row), {"escape": '"'})
    named = headers.withColumn("_row", parsed).select("file", F.array_compact(F.array(*[f"_row.{p}" for p in places])).alias("names"))

    cells = reader.schema(row).option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    cells = cells.select(F.col("_metadata.file_path").alias("file"), F.array(*places).alias("_cells")).join(named, "file")

    def cell(name: str):
        at = F.array_position("names", name).cast("int")
        return F.when(at > 0, F.get("_cells", at - 1)).alias(name)

    return named, cells.select("file", *[cell(c) for c in columns])
