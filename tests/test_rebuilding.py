"""Nested rows through flat tables and back, and the one pass against a projection per table."""

from pyspark.sql import functions as F

from plumage.operators.relationalize import rebuild, relationalize, write_flat_tables

NESTED = ("k string, n long, s struct<a: long, list: array<struct<x: string, deep: array<array<long>>, more: array<struct<y: long>>>>, "
          "plain: array<string>>, top array<long>")
# An empty and a null array at each depth, null elements, a struct of nulls, repeated values.
ROWS = [
    ("1", 1, (5, [("a", [[1, 2], [], None], [(1,), (2,)]), ("b", [], []), ("c", None, None)], ["p", None, "p"]), [3, 3]),
    ("2", None, (None, [], None), []),
    ("3", 3, None, None),
    ("4", 4, (7, None, []), [None]),
    ("5", 5, (8, [None, ("z", [None, [9]], [(None,), (4,)])], None), [1]),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rows_come_back(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, NESTED)
    tables = write_flat_tables(df, "k", f"{scratch_dir}/tables")
    again = rebuild(tables, df.schema)
    assert again.schema.simpleString() == df.schema.simpleString()
    # The struct in the list of row 5 holds a null only, so it counts as null.
    wanted = [r if r[0] != "5" else ("5", 5, (8, [None, ("z", [None, [9]], [None, (4,)])], None), [1]) for r in ROWS]
    assert rows_of(again) == rows_of(spark.createDataFrame(wanted, NESTED))


def test_one_pass_gives_the_same_tables(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, NESTED)
    one_by_one, at_once = relationalize(df, "k"), write_flat_tables(df, "k", f"{scratch_dir}/tables")
    assert list(one_by_one) == list(at_once) and len(at_once) == 7
    for name, table in one_by_one.items():
        assert at_once[name].columns == table.columns, name
        assert rows_of(at_once[name]) == rows_of(table), name


def test_no_rows(spark, scratch_dir):
    df = spark.createDataFrame([], NESTED)
    tables = write_flat_tables(df, "k", f"{scratch_dir}/tables")
    assert rebuild(tables, df.schema).collect() == []


def test_rows_without_arrays_are_spread_over_tasks(spark, scratch_dir):
    df = spark.createDataFrame([(str(i), [([i],)] if i < 20 else None) for i in range(2000)], "k string, top array<struct<deep: array<long>>>")
    tables = write_flat_tables(df, "k", f"{scratch_dir}/tables")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r.rows for r in rebuild(tables, df.schema).groupBy(F.spark_partition_id()).agg(
            F.count("k").alias("rows"), F.count("top")).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 2000 and max(sizes) < 500
