"""Batch refresh of the mart: read, validate, stage, rebuild and publish.

A refresh is idempotent: each of the six outputs is replaced whole, so rerunning
after a failure part-way through the writes leaves complete, correct output.
The fact is written first and the summaries are computed from the published
fact read back, which cuts the lineage (a lost executor recomputes from the
written files, not the joins) and lets Parquet prune to the few columns a
summary needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.functions.dates import as_of_literal
from starmart.operators.audit import table_shapes
from starmart.plans.mart import (
    DATE_COLUMNS,
    DEFAULT_THRESHOLD,
    MART_TABLES,
    REQUIRED_COLUMNS,
    fact_orders,
    dim_customers,
    dim_products,
    summary_by_product,
    summary_by_region,
    summary_by_rep,
    validate_inputs,
)
from starmart.session import stored
from starmart.sources.csv import INPUT_SCHEMAS, MISSING_TOKENS, read_directory, read_objects, read_tables
from starmart.sources.sinks import read_table, stage_tables, write_table

INPUT_NAMES = ("sales", "customers", "products")


def _absolute(path: str) -> str:
    """The path with its file system and working folder, without ``..``, ending in one slash."""
    context = SparkSession.active().sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    full = found.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(found)
    return full.toString().rstrip("/") + "/"


def check_no_overlap(outputs: list[str], inputs: list[str]) -> None:
    """Refuse output paths inside, or containing, an input path (reads are lazy)."""
    places = {path: _absolute(path) for path in {*outputs, *inputs}}
    for o in outputs:
        for i in inputs:
            a, b = places[o], places[i]
            if a.startswith(b) or b.startswith(a):
                raise ValueError(f"output path {o} overlaps input path {i}")


def table_path(file: str) -> str:
    """The table that a data file belongs to: the file itself, or the folder around its parts."""
    path = file.rstrip("/")
    while re.match(r"part-|[^/]+=", path.rsplit("/", 1)[-1]):
        path = path.rsplit("/", 1)[0]
    return path


def input_paths(tables: Mapping[str, DataFrame]) -> list[str]:
    """The files and table folders that the inputs are read from."""
    return sorted({unquote(table_path(f)) for df in tables.values() for f in df.inputFiles()})


def build_mart(
    tables: Mapping[str, DataFrame],
    *,
    threshold: float = DEFAULT_THRESHOLD,
    as_of=None,
    drop_inactive: bool = True,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six mart tables from three inputs, and a shape audit of inputs and outputs.

    The audit lists sales, customers and products as given (products before the
    active filter), then the six outputs.
    """
    validate_inputs(tables)
    sales, customers, products = (tables[n] for n in INPUT_NAMES)
    # Written once, since four tables and the audit read it.
    fact = stored(fact_orders(sales, customers, products, threshold=threshold, drop_inactive=drop_inactive), "fact")
    as_of_col = as_of_literal(as_of)
    out = {
        "fact_orders": fact,
        "dim_customers": dim_customers(customers, as_of_col),
        "dim_products": dim_products(products, drop_inactive=drop_inactive),
        "summary_by_region": summary_by_region(fact),
        "summary_by_product": summary_by_product(fact),
        "summary_by_rep": summary_by_rep(fact),
    }
    shapes = table_shapes({**{n: tables[n] for n in INPUT_NAMES}, **out})
    return out, shapes


def refresh_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    *,
    staging_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of=None,
    fmt: str = "parquet",
    drop_inactive: bool = True,
    date_columns: Sequence[str] = DATE_COLUMNS,
    files: Mapping[str, str] | None = None,
    max_concurrent_writes: int = 4,
) -> DataFrame:
    """Rebuild and publish the mart from already-read inputs; return the row-count audit.

    ``files`` maps mart tables to the names they are published under; tables it does
    not name are neither built nor written.  Without it all six keep their names.

    Order of work: validate (schemas only), refuse overlapping paths; then stage
    raw copies while writing the fact; then dimensions and summaries, the
    summaries read from the written fact.
    """
    validate_inputs(tables)
    outputs = [output_dir] + ([staging_dir] if staging_dir else [])
    check_no_overlap(outputs, input_paths(tables))
    files = dict(files) if files is not None else {name: name for name in MART_TABLES}
    unknown = sorted(set(files) - set(MART_TABLES))
    if unknown:
        raise ValueError(f"no mart table named {', '.join(unknown)}")
    as_of_col = as_of_literal(as_of)
    base = output_dir.rstrip("/")
    inputs = {n: tables[n] for n in INPUT_NAMES}
    sales, customers, products = (inputs[n] for n in INPUT_NAMES)
    fact = fact_orders(
        sales, customers, products, threshold=threshold, drop_inactive=drop_inactive, date_columns=date_columns
    )

    # Independent writes run as concurrent Spark jobs; each table is replaced whole.
    with ThreadPoolExecutor(max_workers=max_concurrent_writes) as pool:
        pending = [pool.submit(stage_tables, {n: df}, staging_dir) for n, df in inputs.items()] if staging_dir else []
        summarized = fact
        if "fact_orders" in files:
            path = f"{base}/{files['fact_orders']}"
            pending.append(pool.submit(write_table, fact, path, fmt))
            for f in pending:
                f.result()
            summarized = read_table(spark, path, fact.schema, fmt)
        built = {
            "dim_customers": lambda: dim_customers(customers, as_of_col, date_columns=date_columns),
            "dim_products": lambda: dim_products(products, drop_inactive=drop_inactive, date_columns=date_columns),
            "summary_by_region": lambda: summary_by_region(summarized),
            "summary_by_product": lambda: summary_by_product(summarized),
            "summary_by_rep": lambda: summary_by_rep(summarized),
        }
        tables_out = {name: build() for name, build in built.items() if name in files}
        for f in [*pending, *[pool.submit(write_table, df, f"{base}/{files[n]}", fmt) for n, df in tables_out.items()]]:
            f.result()

    schemas = {"fact_orders": fact.schema, **{name: df.schema for name, df in tables_out.items()}}
    counts = [(name, df.count(), len(df.columns)) for name, df in inputs.items()]
    for name in MART_TABLES:
        if name in files:
            back = read_table(spark, f"{base}/{files[name]}", schemas[name], fmt)
            counts.append((name, back.count(), len(schemas[name].fields)))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint, n_cols bigint")


def refresh_mart(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    location: str | None = None,
    table_names: Mapping[str, str] | None = None,
    staging_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    as_of=None,
    fmt: str = "parquet",
    schemas: Mapping[str, T.StructType] = INPUT_SCHEMAS,
    na_tokens: Iterable[str] = MISSING_TOKENS,
    drop_inactive: bool = True,
    date_columns: Sequence[str] = DATE_COLUMNS,
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full refresh from one source: ``directory`` (CSV folder), ``objects`` (CSV
    objects under a URI), ``catalog`` (named tables) or ``parquet`` (a folder of
    ``<name>.parquet``).  ``table_names`` maps sales/customers/products to the
    names used by the source.

    CSV cells are read by ``schemas`` (per sales/customers/products) and
    ``na_tokens``; one that does not parse is null.  The other settings are those
    of :func:`refresh_tables`.
    """
    names = dict(zip(INPUT_NAMES, INPUT_NAMES))
    names.update(table_names or {})
    if source == "directory":
        found = read_directory(spark, location, schemas={names[n]: s for n, s in schemas.items()}, na_tokens=na_tokens)
        tables = {n: found.get(names[n]) for n in INPUT_NAMES}
    elif source == "objects":
        typed = {names[n]: s for n, s in schemas.items()}
        found = read_objects(spark, location, [names[n] for n in INPUT_NAMES], schemas=typed, na_tokens=na_tokens)
        tables = {n: found[names[n]] for n in INPUT_NAMES}
    elif source == "catalog":
        found = read_tables(spark, [names[n] for n in INPUT_NAMES])
        tables = {n: found[names[n].split(".")[-1]] for n in INPUT_NAMES}
    elif source == "parquet":
        base = location.rstrip("/")
        tables = {n: spark.read.parquet(f"{base}/{names[n]}.parquet") for n in INPUT_NAMES}
    else:
        raise ValueError(f"unknown source {source!r}")
    return refresh_tables(
        spark, tables, output_dir, staging_dir=staging_dir, threshold=threshold, as_of=as_of, fmt=fmt,
        drop_inactive=drop_inactive, date_columns=date_columns, files=files,
    )


__all__ = ["REQUIRED_COLUMNS", "build_mart", "check_no_overlap", "refresh_mart", "refresh_tables"]
