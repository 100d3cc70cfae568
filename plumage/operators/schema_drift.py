"""Schema discovery, drift and merge over raw landed JSON lines.

Every line that is one complete JSON object is parsed into a VARIANT and
walked level by level with ``explode``: objects open into ``parent.key``,
arrays into ``parent[]``, and scalars are kept as leaves.  The walk is a
chain of narrow steps in one stage, so the lines are read once.  Leaf kinds are then aggregated per path
(and per load for drift), so the cost grows with the data, never with one
task holding a whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumage.schema import PARTITION_COLUMNS, TIMELINE, ddl
from plumage.runtime import ensure_checkpoint_dir
from plumage.sources.raw import folder_of

MAX_LEVELS = 8

# Kind of a scalar JSON value, from the type the VARIANT records for it.
_KIND = """CASE
  WHEN t = 'VOID' THEN NULL
  WHEN t IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'int'
  WHEN t RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$' THEN 'int'
  WHEN t LIKE 'DECIMAL%' OR t IN ('DOUBLE', 'FLOAT') THEN 'frac'
  WHEN t = 'BOOLEAN' THEN 'bool'
  ELSE 'string' END"""


def _step(nodes: DataFrame) -> DataFrame:
    m = "try_variant_get(val, '$', 'map<string,variant>')"
    a = "try_variant_get(val, '$', 'array<variant>')"
    children = F.expr(
        f"""CASE WHEN leaf THEN array(named_struct('path', path, 'val', val, 'leaf', true))
        WHEN {m} IS NOT NULL THEN transform(map_entries({m}),
            e -> named_struct('path', concat(path, '.', e.key), 'val', e.value, 'leaf', false))
        WHEN {a} IS NOT NULL THEN transform({a},
            x -> named_struct('path', concat(path, '[]'), 'val', x, 'leaf', false))
        ELSE array(named_struct('path', path, 'val', val, 'leaf', true)) END"""
    )
    keys = [c for c in nodes.columns if c not in ("path", "val", "leaf")]
    return nodes.select(*keys, F.explode(children).alias("n")).select(
        *keys, "n.path", "n.val", "n.leaf"
    )


def json_leaves(lines: DataFrame, line_col: str = "line", keys=(), levels: int = MAX_LEVELS) -> DataFrame:
    """``keys..., path, kind`` for every scalar value of every JSON-object line.

    ``kind`` is ``int``, ``frac``, ``bool``, ``string``, or null for JSON null.
    An empty object gives one row with a null path.  Lines that are blank or
    not one complete JSON object are skipped.  Values
    nested deeper than ``levels`` come out with kind ``container``.
    """
    # A VARIANT keeps 1.0 as 1; with another fraction the number still shows that it was written with one.
    v = F.try_parse_json(F.regexp_replace(line_col, r"([:\[,]\s*-?\d+)\.0+(?=\s*[,}\]])", "$1.5"))
    top = lines.select(*keys, v.alias("v")).select(
        *keys, F.expr("try_variant_get(v, '$', 'map<string,variant>')").alias("obj")
    ).filter(F.col("obj").isNotNull())
    nodes = top.select(*keys, F.explode_outer("obj").alias("path", "val")).withColumn("leaf", F.lit(False))
    for _ in range(levels):
        nodes = _step(nodes)
    nested = F.expr(
        "NOT leaf AND (try_variant_get(val, '$', 'map<string,variant>') IS NOT NULL "
        "OR try_variant_get(val, '$', 'array<variant>') IS NOT NULL)"
    )
    t = F.expr("schema_of_variant(val)")
    return nodes.select(*keys, "path", nested.alias("nested"), t.alias("t")).select(
        *keys, "path", F.when(F.col("nested"), F.lit("container")).otherwise(F.expr(_KIND)).alias("kind")
    )


def _type_of(kinds: str = "kinds"):
    k = F.col(kinds)
    return (
        F.when(F.size(k) == 0, "string")
        .when(F.forall(k, lambda x: x == "int"), "bigint")
        .when(F.forall(k, lambda x: x.isin("int", "frac")), "double")
        .when(F.forall(k, lambda x: x == "bool"), "boolean")
        .otherwise("string")
    )


def leaf_types(lines: DataFrame, line_col: str = "line", keys=()) -> DataFrame:
    """One type per (keys, path): bigint, double, boolean or string (conflicts widen to string).

    ``only_null`` marks paths without any value, which are typed string.

    The data is read once: the walk goes ``MAX_LEVELS`` deep, the aggregated
    result (one row per path) is checkpointed, and only if it shows deeper
    nesting is the walk repeated with twice the depth.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    levels = MAX_LEVELS
    while True:
        leaves = json_leaves(lines, line_col, keys, levels)
        types = leaves.groupBy(*keys, "path").agg(F.collect_set("kind").alias("kinds")).checkpoint()
        if types.filter(F.array_contains("kinds", "container")).isEmpty():
            return types.select(*keys, "path", _type_of().alias("data_type"), (F.size("kinds") == 0).alias("only_null"))
        levels *= 2


def landed_schema(landed_lines: DataFrame) -> DataFrame:
    """Every leaf field path across all landed lines, with one type."""
    return leaf_types(landed_lines).filter(F.col("path").isNotNull()).drop("only_null")


# ----- expected schema and drift -----

_SIMPLE = {T.StringType(): "string", T.LongType(): "bigint", T.DoubleType(): "double",
           T.IntegerType(): "bigint", T.BooleanType(): "boolean"}


def schema_leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Leaf paths of a declared schema in the same notation (``a.b``, ``arr[]``)."""
    out: list[tuple[str, str]] = []

    def walk(dtype, path):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dtype, T.ArrayType):
            walk(dtype.elementType, path + "[]")
        else:
            out.append((path, _SIMPLE.get(dtype, "string")))

    walk(schema, prefix)
    return out


CORE_FIELDS = ("id", "text", "lang", "author_id", "created_at", "ingested_at_int")


def expected_timeline_paths() -> list[tuple[str, str]]:
    fields = [f for f in TIMELINE.fields if f.name not in PARTITION_COLUMNS]
    return schema_leaf_paths(T.StructType(fields))


def schema_drift(landed_lines: DataFrame, expected: list[tuple[str, str]] | None = None,
                 core_fields=CORE_FIELDS) -> DataFrame:
    """Per load (folder) the added, retyped and missing fields against the expected schema."""
    spark = landed_lines.sparkSession
    expected = expected if expected is not None else expected_timeline_paths()
    exp = spark.createDataFrame(expected, "path string, expected_type string")
    lines = landed_lines.select(folder_of(F.col("source_path")).alias("load"), "line")
    found = leaf_types(lines, keys=["load"])
    # The expected schema is a fixed handful of rows: broadcasting it is bounded.
    compared = found.filter(F.col("path").isNotNull()).join(F.broadcast(exp), "path", "left")
    changes = compared.select(
        "load", "path",
        F.when(F.col("expected_type").isNull(), "added")
        .when(F.col("expected_type") != F.col("data_type"), "retyped").alias("change"),
        F.col("data_type").alias("found_type"),
    ).filter(F.col("change").isNotNull())
    loads = found.select("load").distinct()
    core = loads.select("load", F.explode(F.array(*[F.lit(c) for c in core_fields])).alias("path"))
    missing = core.join(found.select("load", "path"), ["load", "path"], "left_anti").select(
        "load", "path", F.lit("missing").alias("change"), F.lit(None).cast("string").alias("found_type")
    )
    return changes.unionByName(missing)


# ----- merge -----

_DDL = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
        "string": T.StringType()}


def schema_from_paths(paths: list[tuple[str, str | None]]) -> T.StructType:
    """Rebuild a nested schema from leaf paths and their types.

    A node seen in more than one form, such as a scalar and an array, is a
    string.  A null fits every form: a path whose type is None says only that
    arrays of that depth may stand there, and alone makes a string.
    """
    tree: dict = {}

    def insert(node, tokens, dtype):
        head, rest = tokens[0], tokens[1:]
        name = head.rstrip("[]")
        depth = (len(head) - len(name)) // 2
        slot = node.setdefault(name, {"depths": set(), "null_depth": 0, "leaf": None, "children": {}})
        if not rest and dtype is None:
            slot["null_depth"] = max(slot["null_depth"], depth)
            return
        slot["depths"].add(depth)
        if rest:
            insert(slot["children"], rest, dtype)
        else:
            slot["leaf"] = dtype if slot["leaf"] in (None, dtype) else "string"

    for path, dtype in paths:
        insert(tree, path.split("."), dtype)

    def type_of(slot) -> T.DataType:
        depth = max(slot["depths"], default=slot["null_depth"])
        if len(slot["depths"]) > 1 or slot["null_depth"] > depth:
            return T.StringType()
        if not slot["children"]:
            dtype = _DDL[slot["leaf"] or "string"]
        else:
            dtype = T.StringType() if slot["leaf"] else build(slot["children"])
        for _ in range(depth):
            dtype = T.ArrayType(dtype)
        return dtype

    def build(node) -> T.StructType:
        return T.StructType([T.StructField(name, type_of(node[name]), True) for name in sorted(node)])

    return build(tree)


def schema_merge(landed_lines: DataFrame) -> DataFrame:
    """All loads in one table under the merged schema of every load.

    New fields become columns, fields a load lacks are null, and a field whose
    kinds conflict is read as text.  Nulls conflict with nothing.  The merged schema is discovered by a
    distributed pass; only its list of field paths reaches the driver.
    """
    types = leaf_types(landed_lines).filter(F.col("path").isNotNull())
    paths = [(r["path"], None if r["only_null"] else r["data_type"]) for r in types.collect()]
    merged = schema_from_paths(paths)
    v = F.try_parse_json(F.col("line"))
    base = landed_lines.select(
        "line_id", folder_of(F.col("source_path")).alias("load"), v.alias("__v")
    ).filter(F.expr("try_variant_get(__v, '$', 'map<string,variant>')").isNotNull())
    cols = [
        F.expr(f"try_variant_get(__v, '$[\"{f.name}\"]', '{ddl(f.dataType)}')").alias(f.name)
        for f in merged.fields
    ]
    return base.select("line_id", "load", *cols)
