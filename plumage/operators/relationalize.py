"""Generic flattening of any nested schema into a root table plus child tables.

Structs become dotted columns.  Every array, at any depth, becomes a child
table ``<name>_<path>`` with ``id`` (the key held by the parent's column),
``index`` (the element position) and the element's columns under
``<path>.val``.  Nested arrays key their children by the parent element, so
keys stay unique at every depth.

``relationalize`` gives every table as a projection of its own, for jobs that
need one or two.  ``write_flat_tables`` makes all of them in one pass over the
input, and ``rebuild`` puts the nested rows together again.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flatten(frame: DataFrame, key: Column, dtype, expr: Column, path: str,
             tables: dict, name: str) -> list[Column]:
    if isinstance(dtype, T.StructType):
        cols: list[Column] = []
        for f in dtype.fields:
            sub = f"{path}.{f.name}" if path else f.name
            cols += _flatten(frame, key, f.dataType, expr.getField(f.name), sub, tables, name)
        return cols
    if isinstance(dtype, T.ArrayType):
        link = F.concat(key, F.lit("/" + path))
        exploded = frame.select(link.alias("id"), F.posexplode(expr).alias("index", "val"))
        element_key = F.concat_ws("#", F.col("id"), F.col("index").cast("string"))
        child_cols = _flatten(
            exploded, element_key, dtype.elementType, F.col("val"), f"{path}.val", tables, name
        )
        tables[f"{name}_{path}"] = exploded.select("id", "index", *child_cols)
        return [F.when(expr.isNotNull(), link).alias(path)]
    return [expr.alias(path)]


def relationalize(df: DataFrame, key: str, name: str = "root") -> dict[str, DataFrame]:
    """Flatten ``df`` into ``{name: root, name_<path>: child, ...}``.

    ``key`` must be a unique, non-null row key; duplicates would make one
    parent's key match another parent's children.
    """
    tables: dict[str, DataFrame] = {}
    root_cols: list[Column] = []
    for f in df.schema.fields:
        root_cols += _flatten(df, F.col(key), f.dataType, F.col(f"`{f.name}`"), f.name, tables, name)
    tables[name] = df.select(*root_cols)
    return dict(sorted(tables.items()))


def join_child(child: DataFrame, root: DataFrame, fk: str, keep: dict | None = None) -> DataFrame:
    """Attach root columns to child rows through ``root.<fk> = child.id``.

    ``keep`` maps root column names to the names they get on the child rows.
    """
    keep = keep or {}
    parent = root.select(F.col(f"`{fk}`").alias("__fk"), *[F.col(f"`{c}`").alias(a) for c, a in keep.items()])
    return child.join(parent, child["id"] == parent["__fk"], "inner").drop("__fk")


# ----- all tables in one pass -----

def _below(dtype: T.DataType, path: str) -> list[tuple[str, T.DataType]]:
    """Paths and element types of the arrays in a value, without those inside other arrays."""
    if isinstance(dtype, T.StructType):
        return [found for f in dtype.fields for found in _below(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return [(path, dtype.elementType)] if isinstance(dtype, T.ArrayType) else []


def _array_paths(dtype: T.DataType, path: str = "") -> list[tuple[str, T.DataType]]:
    """The same for arrays at every depth, parents first."""
    return [found for at, element in _below(dtype, path) for found in [(at, element), *_array_paths(element, f"{at}.val")]]


def _columns(value: Column, dtype: T.DataType, path: str, key: Column) -> list[Column]:
    """The flat columns of a value; an array leaves the key of its rows."""
    if isinstance(dtype, T.StructType):
        return [c for f in dtype.fields for c in _columns(value.getField(f.name), f.dataType, f"{path}.{f.name}", key)]
    return [(F.when(value.isNotNull(), F.concat(key, F.lit(f"/{path}"))) if isinstance(dtype, T.ArrayType) else value).alias(path)]


def _rows(value: Column, dtype: T.DataType, path: str, key: Column, wanted: str) -> Column | None:
    """The rows of the array at the path ``wanted`` inside a value, or None if it isn't there."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            found = _rows(value.getField(f.name), f.dataType, f"{path}.{f.name}", key, wanted)
            if found is not None:
                return found
        return None
    if not isinstance(dtype, T.ArrayType) or not f"{wanted}.".startswith(f"{path}."):
        return None
    link = F.concat(key, F.lit(f"/{path}"))
    if wanted == path:
        return F.transform(value, lambda x, i: F.struct(
            link.alias("id"), i.alias("index"),
            *_columns(x, dtype.elementType, f"{path}.val", F.concat_ws("#", link, i.cast("string")))))
    return F.flatten(F.filter(F.transform(value, lambda x, i: _rows(
        x, dtype.elementType, f"{path}.val", F.concat_ws("#", link, i.cast("string")), wanted)), lambda rows: rows.isNotNull()))


def write_flat_tables(df: DataFrame, key: str, path: str, name: str = "root") -> dict[str, DataFrame]:
    """Write the tables of ``relationalize`` in one scan of the input, and read them back.

    Every input row becomes the rows of all its tables.  They lie in a folder for
    each table, where the columns of the other tables are empty.
    """
    schema, row_key = df.schema, F.col(key)
    root = [c for f in schema.fields for c in _columns(F.col(f"`{f.name}`"), f.dataType, f.name, row_key)]
    tables = {name: F.array(F.struct(*root))}
    for at, _ in _array_paths(schema):
        tables[f"{name}_{at}"] = next(rows for f in schema.fields if (
            rows := _rows(F.col(f"`{f.name}`"), f.dataType, f.name, row_key, at)) is not None)
    types = {t: df.select(rows.alias("rows")).schema["rows"].dataType.elementType for t, rows in tables.items()}

    def marked(table: str, rows: Column) -> Column:
        others = {t: F.lit(None).cast(types[t]) for t in tables}
        return F.coalesce(F.transform(rows, lambda row: F.struct(
            F.lit(table).alias("table_name"), *[(row if t == table else nothing).alias(t) for t, nothing in others.items()])), F.array())

    every = df.select(F.inline(F.concat(*[marked(t, rows) for t, rows in tables.items()])))
    every.write.partitionBy("table_name").parquet(path)
    return read_flat_tables(df.sparkSession, path, types)


def read_flat_tables(spark: SparkSession, path: str, types: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The tables written to ``path``, of the given types.  Each scan reads its own table only."""
    layout = T.StructType([T.StructField("table_name", T.StringType()), *[T.StructField(t, kind) for t, kind in types.items()]])
    every = spark.read.schema(layout).parquet(path)
    return {t: every.filter(F.col("table_name") == t).select(f"`{t}`.*") for t in sorted(types)}


def rebuild(tables: dict[str, DataFrame], schema: T.StructType, name: str = "root") -> DataFrame:
    """The nested rows that the flat tables come from, under their ``schema``.

    Each child table is joined to its parent through the parent's key, the
    deepest first.  An empty array keeps its key and comes back empty, a null one
    has none.  A struct whose fields are all null comes back as null.
    """

    def column(path: str) -> Column:
        return F.col(f"`{path}`")

    def leaves(dtype: T.DataType, path: str) -> list[Column]:
        if isinstance(dtype, T.StructType):
            return [c for f in dtype.fields for c in leaves(f.dataType, f"{path}.{f.name}")]
        return [column(path)]

    def value(dtype: T.DataType, path: str) -> Column:
        if not isinstance(dtype, T.StructType):
            return column(path)
        some = functools.reduce(operator.or_, [c.isNotNull() for c in leaves(dtype, path)], F.lit(False))
        return F.when(some, F.struct(*[value(f.dataType, f"{path}.{f.name}").alias(f.name) for f in dtype.fields]))

    def with_arrays(frame: DataFrame, dtype: T.DataType, path: str) -> DataFrame:
        # Rows without an array look for a link that no child has, each for its own: else all would meet in one task.
        none = F.xxhash64(*[column(c) for c, kind in frame.dtypes if not kind.startswith(("map", "variant"))]).cast("string")
        frame = frame.withColumn("__none", none)
        for at, element in _below(dtype, path):
            child = with_arrays(tables[f"{name}_{at}"], element, f"{at}.val")
            items = F.array_sort(F.collect_list(F.struct("index", value(element, f"{at}.val").alias("item"))))
            lists = child.groupBy(F.col("id").alias("__link")).agg(items.alias("__items"))
            array = F.when(column(at).isNotNull(), F.coalesce(F.transform("__items", lambda x: x["item"]), F.array()))
            frame = frame.join(lists, F.coalesce(column(at), "__none") == F.col("__link"), "left").withColumn(at, array).drop("__link", "__items")
        return frame

    whole = with_arrays(tables[name], schema, "")
    return whole.select(*[value(f.dataType, f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
