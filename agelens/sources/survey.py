"""Survey tables: declared schemas, typed reads and the ingest report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agelens import survey


class MissingKeyError(ValueError):
    """A survey table lacks the participant key."""


def table_schema(name: str) -> T.StructType:
    """Declared schema of a survey table: key BIGINT, unit codes STRING, the rest DOUBLE."""
    fields = []
    for column in survey.TABLE_COLUMNS[name]:
        if column == survey.KEY:
            dtype = T.LongType()
        elif column in survey.STRING_COLUMNS:
            dtype = T.StringType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(column, dtype, True))
    return T.StructType(fields)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every floating column."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str, where: Column | None = None) -> DataFrame:
    """Read one survey table with its declared schema.

    The file's own footer is checked first: a table without the key fails, naming
    the table. Declared columns absent from the file read as NULL. Columns that
    are not declared follow the declared ones, with their own types.

    ``where`` filters the stored values before NaN becomes NULL, so the Parquet
    scan receives it and skips row groups by their statistics. It must be false
    for NaN (as ``x < bound`` is), or NaN rows it keeps would read as NULL.
    """
    found = spark.read.parquet(path).schema
    if survey.KEY not in found.fieldNames():
        raise MissingKeyError(f"survey table '{name}' has no {survey.KEY} column ({path})")
    declared = table_schema(name)
    others = [f for f in found if f.name not in declared.fieldNames()]
    raw = spark.read.schema(T.StructType([*declared, *others])).parquet(path)
    return nan_to_null(raw if where is None else raw.filter(where))


def load_survey(spark: SparkSession, base_dir: str, tables=survey.CATALOG) -> dict[str, DataFrame]:
    """All survey tables of a folder, in catalog order."""
    return {name: read_table(spark, table_path(base_dir, name), name) for name in tables}


def _row_nulls(df: DataFrame) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("long") for c in df.columns])


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, columns, distinct and repeated keys, null cells.

    All tables are summarised in one job: per (table, key) counts, then per table.
    """
    parts = []
    for order, (name, df) in enumerate(tables.items(), start=1):
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            F.lit(order).alias("join_order"),
            F.lit(len(df.columns)).alias("columns"),
            F.col(survey.KEY).alias("key"),
            _row_nulls(df).alias("nulls"),
        ))
    per_key = (reduce(DataFrame.unionByName, parts)
               .groupBy("table_name", "join_order", "columns", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("nulls").alias("nulls")))
    return (per_key.groupBy("table_name", "join_order", "columns")
            .agg(F.sum("n").cast("long").alias("rows_read"),
                 F.count("key").cast("long").alias("distinct_keys"),
                 F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_keys"),
                 F.sum("nulls").cast("long").alias("null_cells"))
            .select("table_name", F.col("join_order").cast("int"), "rows_read",
                    F.col("columns").cast("int"), "distinct_keys", "repeated_keys", "null_cells"))


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as Parquet under ``out_dir``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = table_path(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def ingest_survey(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Read the raw survey tables, write typed copies, report what was loaded."""
    written = write_tables(load_survey(spark, source_dir), out_dir)
    return ingest_report({name: spark.read.parquet(path) for name, path in written.items()})


def read_xport_table(spark: SparkSession, paths: str, name: str) -> DataFrame:
    """One survey table from transport files: declared columns in their types, then all others as read."""
    from agelens.sources.xport import read_xport

    raw = read_xport(spark, paths)
    if survey.KEY not in raw.columns:
        raise MissingKeyError(f"survey table '{name}' has no {survey.KEY} column ({paths})")
    declared = table_schema(name)
    cols = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared.fields]
    return raw.select(*cols, *[F.col(f"`{c}`") for c in raw.columns if c not in declared.fieldNames()])


def ingest_library(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write each member of one transport file as a typed table ``out_dir/<member>.parquet``; returns all records.

    Which members there are and what they hold is learned from the file. One row per
    record: ``member``, ``member_position`` from 1, the participant key (NULL for a
    member without it), and the record's other values in column order as
    ``numbers`` and ``texts``. Missing numbers are NULL and keep their place.
    """
    from agelens.sources.xport import read_library

    parts = []
    for position, (member, table) in enumerate(read_library(spark, path).items(), start=1):
        where = table_path(out_dir, member)
        has_key = survey.KEY in table.columns
        (table.withColumn(survey.KEY, F.col(survey.KEY).cast("long")) if has_key else table).write.parquet(where)
        kinds = {"double": [], "string": []}
        for name, kind in table.dtypes:
            if name != survey.KEY:
                kinds[kind].append(F.col(f"`{name}`"))
        parts.append(spark.read.parquet(where).select(
            F.lit(member).alias("member"), F.lit(position).alias("member_position"),
            (F.col(survey.KEY) if has_key else F.lit(None).cast("long")).alias(survey.KEY),
            F.array(*kinds["double"]).cast("array<double>").alias("numbers"),
            F.array(*kinds["string"]).cast("array<string>").alias("texts")))
    return reduce(DataFrame.unionByName, parts)


def ingest_xport(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Rows of every table's transport files, tagged with ``table_name``.

    ``files`` maps a catalog name to comma-separated paths or globs. Tables are
    stacked by column name; a column a table lacks is NULL in its rows.
    """
    parts = [read_xport_table(spark, paths, name).select(F.lit(name).alias("table_name"), "*")
             for name, paths in files.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
