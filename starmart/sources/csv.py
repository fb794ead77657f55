"""CSV sources: typed reads of landing files, directory reads, object and catalog reads.

CSV text is read as strings first.  Cells equal to a common missing-value token
become null, then each column is cast with ``try_cast`` so a bad cell is null
instead of failing the job.  Quoted fields may hold commas, doubled quotes and
newlines, so files are parsed in multi-line mode (one task per file).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 text values a CSV cell may hold to mean "missing" (exact, case-sensitive).
MISSING_TOKENS = (
    "",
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

# Stands for a quoted empty field while reading, so it stays apart from null.
EMPTY_MARK = "\u0001EMPTY\u0001"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# Typed schema of the order lines as they land in CSV drops (dates still text).
SALES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("sales_rep", T.StringType()),
    ]
)

CUSTOMERS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("join_date", T.StringType()),
        T.StructField("credit_limit", T.LongType()),
    ]
)

PRODUCTS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("cost_price", T.DoubleType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("launch_date", T.StringType()),
        T.StructField("is_active", T.StringType()),
    ]
)

# Known input schemas by table name; other tables have their types inferred.
INPUT_SCHEMAS = {
    "sales": SALES_CSV_SCHEMA,
    "customers": CUSTOMERS_CSV_SCHEMA,
    "products": PRODUCTS_CSV_SCHEMA,
}


def _reader(spark: SparkSession, options: Mapping[str, str] | None = None):
    opts = dict(READ_OPTIONS)
    if options:
        opts.update(options)
    return spark.read.options(**opts)


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file, header) for each non-empty text file: its first line, found in one job."""
    # The lines of a file's first block are numbered in order.
    lines = spark.read.text(list(paths)).filter("_metadata.file_block_start = 0").select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("number")
    )
    first = lines.groupBy("file").agg(F.min_by("value", "number").alias("header"))
    return first.select("file", F.regexp_replace("header", "^\ufeff|\r$", "").alias("header"))


def read_text_csv(
    spark: SparkSession, path: str | Sequence[str], *, options: Mapping[str, str] | None = None, same_header: bool = False
) -> DataFrame:
    """Every column as text, named by the header of its own file; quoted empty text stays ``""``.

    Files may have their columns in different orders, or lack some; a column that a
    file lacks is null.  ``same_header`` skips the look at every file's first line.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = _reader(spark, options).csv(paths)
    parts = [df]
    if not same_header and len(df.inputFiles()) > 1:
        headers = file_headers(spark, paths)
        kinds = [r.header for r in headers.select("header").distinct().collect()]
        if len(kinds) > 1:
            files = [[unquote(r.file) for r in headers.filter(F.col("header") == h).select("file").collect()] for h in sorted(kinds)]
            parts = [_reader(spark, options).csv(group) for group in files]
    named = [
        part.select(
            *[F.when(F.col(f"`{c}`") == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in part.columns],
            F.col("_metadata.file_path").alias("_source_file"),
        )
        for part in parts
    ]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), named)


def null_tokens(df: DataFrame, tokens: Iterable[str] | Mapping[str | None, Iterable[str]] = MISSING_TOKENS) -> DataFrame:
    """Replace text cells equal to one of ``tokens`` with null.

    A mapping gives columns tokens of their own; its entry for None holds for the rest.
    """
    if not isinstance(tokens, Mapping):
        tokens = {None: tokens}
    cleaned = {}
    for f in df.schema.fields:
        missing = list(tokens.get(f.name, tokens.get(None, ())))
        if missing and isinstance(f.dataType, T.StringType) and not f.name.startswith("_"):
            cleaned[f.name] = F.when(~F.col(f"`{f.name}`").isin(missing), F.col(f"`{f.name}`"))
    return df.withColumns(cleaned) if cleaned else df


# A number as people and programs write it, and the two words for doubles that are none;
# a cast alone would also take "1.5d" and "2f".
_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)\s*$"


def _cast(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.NumericType):
        c = F.when(c.rlike(_NUMBER), c)
    return c.try_cast(data_type)


def cast_failure_columns(df: DataFrame, schema: T.StructType) -> list[Column]:
    """Per column, a count of present text cells that fail to cast to the schema type."""
    out = []
    for field in schema.fields:
        if field.name not in df.columns or isinstance(field.dataType, T.StringType):
            continue
        c = F.col(f"`{field.name}`")
        out.append(F.count_if(c.isNotNull() & _cast(c, field.dataType).isNull()).alias(field.name))
    return out


def infer_schema(df: DataFrame, columns: Sequence[str] | None = None) -> T.StructType:
    """Pick BIGINT, DOUBLE or STRING per text column from one aggregate of failed casts."""
    cols = [c for c in (columns or df.columns) if not c.startswith("_")]
    if not cols:
        return T.StructType([])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs.append(F.count_if(x.isNotNull() & _cast(x, T.LongType()).isNull()).alias(f"l{i}"))
        aggs.append(F.count_if(x.isNotNull() & _cast(x, T.DoubleType()).isNull()).alias(f"d{i}"))
        aggs.append(F.count(x).alias(f"n{i}"))
    row = df.agg(*aggs).collect()[0]
    fields = []
    for i, c in enumerate(cols):
        if row[f"n{i}"] and row[f"l{i}"] == 0:
            fields.append(T.StructField(c, T.LongType()))
        elif row[f"n{i}"] and row[f"d{i}"] == 0:
            fields.append(T.StructField(c, T.DoubleType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


def apply_schema(df: DataFrame, schema: T.StructType, *, keep_extra: bool = True) -> DataFrame:
    """Cast text columns to ``schema``; columns the schema lacks are kept as text."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        if c in types:
            cols.append(_cast(F.col(f"`{c}`"), types[c]).alias(c))
        elif keep_extra:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | None = None,
    *,
    na_tokens: Iterable[str] = MISSING_TOKENS,
    keep_source: bool = False,
    options: Mapping[str, str] | None = None,
    failures: dict[str, int] | None = None,
) -> DataFrame:
    """Read CSV files with a header into a typed table.

    Missing-value tokens become null, then columns are cast to ``schema`` (types
    inferred from the cleaned text when None).  A cell that does not parse is
    null.  ``keep_source`` keeps a ``_source_file`` column with each row's file.
    ``failures``, a dict to fill, takes the number of cells per column that were present
    but do not parse, from one more pass over the files.
    """
    raw = null_tokens(read_text_csv(spark, path, options=options), na_tokens)
    if schema is None:
        schema = infer_schema(raw)
    counts = cast_failure_columns(raw, schema)
    if failures is not None and counts:
        failures.update(raw.agg(*counts).first().asDict())
    typed = apply_schema(raw, schema)
    return typed if keep_source else typed.drop("_source_file")


def folder_of(table_file: str) -> Column:
    """Drop folder of a row's source file, whether the table is a file or a part-file folder."""
    name = table_file.replace(".", r"\.")
    return F.regexp_extract(F.col("_source_file"), rf"([^/]+)/{name}(/[^/]*)?$", 1)


def list_entries(spark: SparkSession, directory: str) -> list[tuple[str, bool]]:
    """(name, is_directory) for each entry directly inside ``directory`` (not recursive)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        raise FileNotFoundError(directory)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        out.append((name, bool(status.isDirectory())))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def read_directory(
    spark: SparkSession,
    directory: str,
    *,
    schemas: Mapping[str, T.StructType] | None = None,
    na_tokens: Iterable[str] = MISSING_TOKENS,
) -> dict[str, DataFrame]:
    """Each ``*.csv`` directly in ``directory`` as a table named by its stem.

    A table may be a single file or a folder of part files (Spark's own output).
    Other files are skipped.  ``schemas`` gives explicit types per table name;
    the rest are inferred.
    """
    schemas = schemas or {}
    base = directory.rstrip("/")
    tables = {}
    for name, _ in list_entries(spark, base):
        if not name.endswith(".csv"):
            continue
        stem = name[: -len(".csv")]
        tables[stem] = read_csv(spark, f"{base}/{name}", schemas.get(stem), na_tokens=na_tokens)
    return tables


def read_objects(
    spark: SparkSession,
    base_uri: str,
    names: Sequence[str] = ("sales", "customers", "products"),
    *,
    schemas: Mapping[str, T.StructType] | None = None,
    na_tokens: Iterable[str] = MISSING_TOKENS,
) -> dict[str, DataFrame]:
    """Read ``<base_uri>/<name>.csv`` objects in place, on any Hadoop-compatible store.

    Every listed object must exist; a missing one is named before any job runs.
    Credentials come from the Spark/Hadoop configuration.
    """
    schemas = schemas or {}
    base = base_uri.rstrip("/")
    missing = [n for n in names if not path_exists(spark, f"{base}/{n}.csv")]
    if missing:
        raise FileNotFoundError(f"missing objects under {base}: {', '.join(n + '.csv' for n in missing)}")
    return {n: read_csv(spark, f"{base}/{n}.csv", schemas.get(n), na_tokens=na_tokens) for n in names}


def read_tables(spark: SparkSession, names: Sequence[str]) -> dict[str, DataFrame]:
    """Catalog tables, each named by the last part of its name; native types kept."""
    return {n.split(".")[-1]: spark.read.table(n) for n in names}


def record_counts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Data records (header excluded, quoted newlines inside a record) per file, in one scan."""
    one_col = T.StructType([T.StructField("_c0", T.StringType())])
    df = _reader(spark).schema(one_col).csv(list(paths))
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("n_rows"))
