"""Declared schemas and readers for the search-quality tables.

Every table is read with its declared schema, never inferred, so that a
drifting source fails loudly instead of silently changing types. Product codes
stay strings (leading zeros matter) and log times carry no zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "search_log": _schema(
        ("search_id", _L), ("dict_term", _S), ("raw_term", _S), ("ts", _TS), ("logged_at", _TS)
    ),
    "responses": _schema(
        ("run_id", _S),
        ("dict_term", _S),
        ("raw_term", _S),
        ("search_date", _D),
        ("body", _S),
        ("attempts", T.IntegerType()),
        ("error", _S),
        ("replied_at", _TS),
    ),
    "baseline_counts": _schema(("raw_term", _S), ("search_date", _D), ("n_results", _L)),
    "candidate_counts": _schema(
        ("dict_term", _S), ("raw_term", _S), ("search_date", _D), ("n_results", _L)
    ),
    "comparison": _schema(
        ("dict_term", _S),
        ("raw_term", _S),
        ("search_date", _D),
        ("n_baseline", _L),
        ("n_candidate", _L),
    ),
    "baseline_hits": _schema(("raw_term", _S), ("sku", _S), ("fitment_id", _L)),
    "baseline_ranked_hits": _schema(
        ("search_date", _D), ("raw_term", _S), ("hit_rank", T.IntegerType()), ("sku", _S), ("fitment_id", _L)
    ),
    "candidate_hits": _schema(
        ("search_date", _D),
        ("raw_term", _S),
        ("dict_term", _S),
        ("sku", _S),
        ("fitment_id", _L),
        ("market", _S),
    ),
    "product": _schema(("sku", _S), ("name_id", _L)),
    "product_name": _schema(("name_id", _L), ("product_name", _S)),
    "vehicle_model": _schema(("model_id", _L), ("model_name", _S)),
    "fitment": _schema(("fitment_id", _L), ("sku", _S), ("model_id", _L)),
    "error_log": _schema(("value", _S)),
    # Tables this library writes.
    "clean_search_log": _schema(
        ("search_id", _L), ("dict_term", _S), ("raw_term", _S), ("ts", _TS), ("logged_at", _TS), ("search_date", _D)
    ),
    "parsed_replies": _schema(
        ("run_id", _S),
        ("dict_term", _S),
        ("raw_term", _S),
        ("search_date", _D),
        ("attempts", T.IntegerType()),
        ("error", _S),
        ("replied_at", _TS),
        ("status", _S),
        ("n_results", _L),
        ("hits", T.ArrayType(T.StructType([T.StructField("sku", _S), T.StructField("fitment_id", _L)]))),
    ),
    "stored_counts": _schema(
        ("run_id", _S), ("dict_term", _S), ("raw_term", _S), ("search_date", _D), ("status", _S), ("n_results", _L)
    ),
    "stored_hits": _schema(
        ("run_id", _S),
        ("search_date", _D),
        ("raw_term", _S),
        ("dict_term", _S),
        ("sku", _S),
        ("fitment_id", _L),
        ("market", _S),
        ("hit_rank", T.IntegerType()),
    ),
    "stored_failures": _schema(
        ("run_id", _S),
        ("dict_term", _S),
        ("raw_term", _S),
        ("search_date", _D),
        ("status", _S),
        ("attempts", T.IntegerType()),
        ("error", _S),
    ),
}


def published_schema(schema: T.StructType) -> T.StructType:
    """``schema`` of a table whose rows lie in folders by ``batch``."""
    return T.StructType([*schema.fields, T.StructField("batch", _S)])


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table this library wrote (possibly partitioned, possibly
    empty) with its declared schema, columns in declared order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table from a database and give it the declared schema.

    A numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` range queries that executors run in parallel; without
    it the whole table arrives through one connection. ``table`` may also be a
    parenthesised subquery with an alias, which lets the database filter rows
    before they are sent.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of ``name``, in declared order."""
    schema = SCHEMAS[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
