"""Landing drops: folders of CSV files, one folder per delivery.

Each ``*.csv`` directly in a drop folder is a table named by its stem; other files
are ignored.  Drops are checked, measured and refreshed together: the folder is a
column of every table, so the number of Spark jobs does not grow with the drops.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import as_of_literal
from starmart.plans import mart
from starmart.plans.mart import DATE_COLUMNS, DEFAULT_THRESHOLD, MART_TABLES, REQUIRED_COLUMNS
from starmart.sources.csv import INPUT_SCHEMAS, MISSING_TOKENS, file_headers, folder_of, read_csv, record_counts

FOLDER = "folder"
# A comma that separates header names, not one inside a quoted name.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _place(file: Column) -> list[Column]:
    """Drop folder and table of a file, which may be a part file inside ``<table>.csv``."""
    pattern = r"([^/]+)/([^/]+)\.csv(/[^/]*)?$"
    return [F.regexp_extract(file, pattern, 1).alias(FOLDER), F.regexp_extract(file, pattern, 2).alias("table_name")]


def drop_headers(spark: SparkSession, root: str) -> DataFrame:
    """(folder, table_name, columns) for every CSV table of every drop, found in one job."""
    names = F.transform(F.split("header", _COMMA), lambda c: F.regexp_replace(F.regexp_replace(c, '^"|"$', ""), '""', '"'))
    found = file_headers(spark, [f"{root.rstrip('/')}/*/*.csv"])
    return found.select(*_place(F.col("file")), names.alias("columns")).groupBy(FOLDER, "table_name").agg(F.max("columns").alias("columns"))


def drop_folders(spark: SparkSession, root: str) -> DataFrame:
    """The drop folders under ``root`` that hold any file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    inside = F.substring_index(F.element_at(F.split("path", f"/{root.rstrip('/').rsplit('/', 1)[-1]}/"), -1), "/", 1)
    return files.select(inside.alias(FOLDER)).distinct()


def validate_drops(
    spark: SparkSession, root: str, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """One row per missing table (null column) or required column per drop under ``root``.

    Only file names and first lines are read.
    """
    wanted = F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.array(*map(F.lit, cols)).alias("wanted")) for t, cols in required.items()
    ])
    expected = drop_folders(spark, root).select(FOLDER, F.inline(wanted))
    absent = F.when(F.col("columns").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array_except("wanted", "columns"))
    found = expected.join(drop_headers(spark, root), [FOLDER, "table_name"], "left")
    return found.select(FOLDER, "table_name", F.explode(absent).alias("column_name"))


def drop_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """(folder, table_name, n_rows, n_cols) for every CSV table of every drop.

    All records are counted in a single scan.
    """
    counted = record_counts(spark, [f"{root.rstrip('/')}/*/*.csv"])
    rows = counted.select(*_place(F.col("file_path")), "n_rows").groupBy(FOLDER, "table_name").agg(F.sum("n_rows").alias("n_rows"))
    shapes = drop_headers(spark, root).join(rows, [FOLDER, "table_name"], "left")
    return shapes.select(FOLDER, "table_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.size("columns").cast("long").alias("n_cols"))


def read_drops(
    spark: SparkSession, root: str, name: str, schema: T.StructType, na_tokens: Iterable[str] | Mapping = MISSING_TOKENS
) -> DataFrame:
    """One table of all drops, typed, with its folder as first column."""
    rows = read_csv(spark, f"{root.rstrip('/')}/*/{name}.csv", schema, na_tokens=na_tokens, keep_source=True)
    return rows.select(folder_of(f"{name}.csv").alias(FOLDER), *[c for c in rows.columns if c != "_source_file"])


def refresh_drops(
    spark: SparkSession,
    root: str,
    output_root: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    as_of=None,
    na_tokens: Iterable[str] | Mapping = MISSING_TOKENS,
    drop_inactive: bool = True,
    date_columns: Sequence[str] = DATE_COLUMNS,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh the mart of every drop into ``output_root/<table>/folder=<drop>``.

    Each drop is refreshed from its own files only.  A drop that lacks a table or a
    required column is left out before any work on it, and gives one row whose error
    names what is missing; the others give one row per input and published table.
    ``files`` maps the mart tables to publish to their names.
    """
    files = dict(files) if files is not None else {name: name for name in MART_TABLES}
    lacking = F.when(F.col("column_name").isNull(), F.concat(F.lit("table "), "table_name")).otherwise(
        F.concat(F.lit("column "), "table_name", F.lit("."), "column_name")
    )
    refused = validate_drops(spark, root).groupBy(FOLDER).agg(F.array_sort(F.collect_list(lacking)).alias("lacking")).checkpoint()
    accepted = drop_folders(spark, root).join(refused, FOLDER, "left_anti").checkpoint()
    errors = refused.select(
        FOLDER, *[F.lit(None).cast(t).alias(c) for c, t in (("table_name", "string"), ("n_rows", "long"), ("n_cols", "long"))],
        F.concat(F.lit("missing input: "), F.array_join("lacking", ", ")).alias("error"),
    )
    if accepted.isEmpty():
        return errors

    sales, customers, products = (
        read_drops(spark, root, name, schema, na_tokens).join(accepted, FOLDER, "left_semi") for name, schema in INPUT_SCHEMAS.items()
    )
    fact = mart.fact_orders(
        sales, customers, products, threshold=threshold, drop_inactive=drop_inactive, date_columns=date_columns, within=[FOLDER]
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        """Replace the table and return it as published."""
        path = f"{output_root.rstrip('/')}/{files[name]}"
        df.write.mode("overwrite").partitionBy(FOLDER).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    published = {"fact_orders": publish("fact_orders", fact)} if "fact_orders" in files else {}
    source = published.get("fact_orders", fact)
    others = {
        "dim_customers": lambda: mart.dim_customers(customers, as_of_literal(as_of), date_columns=date_columns),
        "dim_products": lambda: mart.dim_products(products, drop_inactive=drop_inactive, date_columns=date_columns),
        "summary_by_region": lambda: mart.summary_by_region(source, within=[FOLDER]),
        "summary_by_product": lambda: mart.summary_by_product(source, within=[FOLDER]),
        "summary_by_rep": lambda: mart.summary_by_rep(source, within=[FOLDER]),
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = {name: pool.submit(publish, name, build()) for name, build in others.items() if name in files}
        published.update({name: p.result() for name, p in pending.items()})

    shapes = drop_table_shapes(spark, root).filter(F.col("table_name").isin(list(INPUT_SCHEMAS))).join(accepted, FOLDER, "left_semi")
    for name, df in published.items():
        counts = accepted.join(df.groupBy(FOLDER).agg(F.count(F.lit(1)).alias("n")), FOLDER, "left")
        shapes = shapes.union(
            counts.select(FOLDER, F.lit(name), F.coalesce("n", F.lit(0)), F.lit(len(df.columns) - 1).cast("long"))
        )
    return shapes.withColumn("error", F.lit(None).cast("string")).union(errors)
