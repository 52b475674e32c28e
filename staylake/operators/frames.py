"""DataFrame helpers used throughout the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_tag(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a `tag_column` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def schema_to_ddl(rows: DataFrame) -> str:
    """Return the column names and types as a DDL string."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in rows.dtypes)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer recognizes as empty."""
    return (
        spark.sql(f"SELECT cast(NULL AS struct<{schema}>) AS row")
        .select("row.*")
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = pa.array(rows, pa.struct(to_arrow_schema(struct_type)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)


def evaluate_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters and joins from recomputing the expensive expressions in `columns`.

    Catalyst pushes a filter below a projection by inlining the projected expression, so each null
    check on a parsed column would parse the text again. The single-row generator used here blocks
    that predicate pushdown. Filters on other columns are still pushed down to the scan.
    """
    other_columns = [column for column in rows.columns if column not in columns]
    return rows.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
