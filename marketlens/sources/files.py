"""CSV and Parquet reading and writing of stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet-style exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens=NULL_TOKENS,
    multiline: bool = False,
    bad_records: str | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``bad_records``, the files are read exactly as :func:`write_table` wrote
    them (see :func:`_read_typed_csv`). Otherwise they are taken as exports of other
    tools, with doubtful values: every column is read as text (so a byte-order mark, quoting and odd values
    cannot shift columns), missing-value tokens become null, and when a schema
    is given its columns are cast by name with ``try_cast`` - a value that does
    not fit becomes null. Columns the schema does not name are kept as text.
    """
    if bad_records:
        return _read_typed_csv(spark, path, schema, bad_records)
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # A leading byte-order mark sticks to the first header name.
    renamed = {c: c.lstrip("\ufeff") for c in raw.columns if c.startswith("\ufeff")}
    if renamed:
        raw = raw.withColumnsRenamed(renamed)
    tokens = list(null_tokens)
    cleaned = raw.select([
        F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in raw.columns
    ])
    if schema is None:
        return cleaned
    casts = {
        f.name: F.col(f.name).try_cast(f.dataType)
        for f in schema.fields
        if f.name in cleaned.columns and not isinstance(f.dataType, T.StringType)
    }
    return cleaned.withColumns(casts) if casts else cleaned


# How tables are exchanged as CSV: quotes are doubled, white space and microseconds are kept,
# and a null is an empty field while an empty text is a quoted one.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
NO_SUCH_TEXT = "\x00null\x00"


def _read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, bad_records: str) -> DataFrame:
    """Read CSV files with the types of ``schema``, without loss.

    Columns are found by their names in each file's header. A record that does
    not fit the columns and types is kept as it stands in the text column
    ``bad_records``, which is null for all others.
    """
    first_lines = (
        spark.read.text(path)
        .select("_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("line"))
        .where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))
        .groupBy("header").agg(F.collect_list("file_path").alias("files")).collect()
    )
    parts = []
    for row in first_lines:  # one row, unless files come from writers that order the columns differently
        names = [name.strip().strip('"') for name in row.header.lstrip("\ufeff").split(",")]
        known = {f.name: f for f in schema.fields}
        fields = [known.get(name, T.StructField(name, T.StringType())) for name in names]
        reader = spark.read.schema(T.StructType([*fields, T.StructField(bad_records, T.StringType())])).options(
            **CSV_OPTIONS, multiLine=True, nullValue=NO_SUCH_TEXT, columnNameOfCorruptRecord=bad_records
        )
        rows = reader.csv(path if len(first_lines) == 1 else row.files)
        parts.append(rows.select(*[
            F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
        ], bad_records))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(bad_records, T.StringType())]))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Overwrite a stored table. CSV gets a header and empty fields for nulls."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)
    elif fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)
    else:
        writer.format(fmt).save(path)


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, mode: str = "error") -> DataFrame:
    """Store ``df`` as Parquet in buckets by ``key``, each sorted by it, and return the stored table.

    Joins and groupings by ``key`` need no shuffle then. Spark writes buckets only to
    tables of its catalog. The entry goes at once; the returned table keeps its files
    and knows how they are laid out.
    """
    entry = f"sorted_{uuid.uuid4().hex}"
    df.write.mode(mode).bucketBy(buckets, key).sortBy(key).option("compression", "zstd").option("path", path).saveAsTable(entry)
    stored = df.sparkSession.table(entry)
    df.sparkSession.sql(f"DROP TABLE {entry}")
    return stored


# Tables a batch run stores and the dashboards reload.
RESULT_TABLES = (
    "cleaned_customers",
    "cleaned_orders",
    "cleaned_payments",
    "cleaned_order_items",
    "user_clusters",
    "rfm_analysis",
    "sales_trends",
)


def load_results(spark: SparkSession, root: str, names=RESULT_TABLES) -> dict:
    """Reload stored cleaned and result tables by name."""
    return {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in names}
