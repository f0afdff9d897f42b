"""JSON cells: schema inference, parsing into structs, flattening and field promotion."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventstar.functions.json_schema import leaf_fields, type_name


class NoSampleError(ValueError):
    """A JSON column has no cell to infer a schema from."""


def is_json_object(column: str | Column) -> Column:
    """True when the text is one JSON object (not an array, scalar, blank or broken)."""
    array = _as_array(column if isinstance(column, Column) else F.col(column))
    kind = F.schema_of_variant(F.try_variant_get(array, "$[0]", "variant"))
    return F.coalesce(_is_one(array) & kind.startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return "['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


#: How numbers, booleans, objects and arrays look when they are read as text.
_NOT_TEXT = r"^(?:-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?$|true$|false$|[{\[])"


def _strict(parsed: Column, cell: Column, schema: T.StructType, path: str = "$[0]") -> list[Column]:
    """The fields of a parsed struct, less those texts that are of another JSON type in the cell.

    The parser also reads numbers, booleans, objects and arrays as text. Only texts that look like one of these are
    looked up in the cell again.
    """
    out = []
    for f in schema.fields:
        value, at = parsed.getField(f.name), path + _path(f.name)
        if isinstance(f.dataType, T.StructType):
            value = F.when(value.isNotNull(), F.struct(*_strict(value, cell, f.dataType, at)))
        elif isinstance(f.dataType, T.StringType):
            kind = F.schema_of_variant(F.try_variant_get(cell, at, "variant"))
            value = F.when(value.isNotNull() & (~value.rlike(_NOT_TEXT) | (kind == "STRING")), value)
        out.append(value.alias(f.name))
    return out


def with_json(df: DataFrame, schemas: Mapping[str, tuple[str | Column, T.StructType]], keep: Sequence[str | Column] = ()) -> DataFrame:
    """``keep``, then a struct for each entry of ``schemas`` (name: text and type), read from the text's JSON object.

    Fields that are absent, null or of another JSON type are NULL. All are if the text is not one strict JSON
    object: single quotes, repeated keys or anything after the object make it broken.
    """
    kept = [F.col(c) if isinstance(c, str) else c for c in keep]
    names = [df.select(c).columns[0] for c in kept]
    texts = {name: F.col(c) if isinstance(c, str) else c for name, (c, _) in schemas.items()}
    # Each text is parsed once for all of its fields. As the row of a generator, what is parsed is computed before any
    # filter on it; from a plain column, the optimizer would copy the parsing into the filter, once for each mention.
    parsed = df.select(*kept, F.inline_outer(F.array(F.struct(
        *[F.from_json(text, schemas[name][1]).alias(f"_{name}") for name, text in texts.items()],
        *[_as_array(text).alias(f"_json_{name}") for name, text in texts.items()]))))
    checked = parsed.select(
        *names, *[F.when(_is_one(F.col(f"_json_{name}")), F.col(f"_{name}")).alias(f"_{name}") for name in texts], *[f"_json_{name}" for name in texts])
    return checked.select(*names, *[
        F.struct(*_strict(F.col(f"_{name}"), F.col(f"_json_{name}"), schema)).alias(name) for name, (_, schema) in schemas.items()])


def _as_array(text: Column) -> Column:
    """The text as the only element of an array. By itself, what follows its first value would be passed over."""
    return F.when(F.rtrim(text, F.lit(" \t\r\n")).endswith("}"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))


def _is_one(array: Column) -> Column:
    return array.isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull()


def _struct_from_ddl(df: DataFrame, ddl: str) -> T.StructType:
    probe = df.sparkSession.range(1).select(F.from_json(F.lit(None).cast("string"), ddl).alias("s"))
    return probe.schema["s"].dataType


def first_sample(df: DataFrame, column: str, order: str | Column | None = None) -> str:
    """The first cell of ``column`` that parses as a JSON object.

    "First" follows ``order`` when given, else the scan order of the DataFrame. Found with a
    distributed ``min_by``, so only the one cell reaches the driver.
    """
    position = (
        F.monotonically_increasing_id()
        if order is None
        else (order if isinstance(order, Column) else F.col(order))
    )
    row = (
        df.select(position.alias("_pos"), F.col(column).alias("_cell"))
        .where(is_json_object("_cell"))
        .agg(F.min_by("_cell", "_pos").alias("sample"))
        .first()
    )
    if row is None or row["sample"] is None:
        raise NoSampleError(f"column {column} has no cell that parses as a JSON object")
    return row["sample"]


_VARIANT_TOKEN = re.compile(r"`(?:[^`]|``)*`|[A-Za-z_][A-Za-z0-9_]*(?:\(\d+,\s*\d+\))?|[<>:,]|\s+")


def _variant_type_to_ddl(text: str) -> str:
    """Translate a ``schema_of_variant`` type string into a Spark DDL type string.

    JSON objects become structs, numbers with a fraction become DOUBLE, and fields that are
    only null or of mixed kinds become STRING.
    """
    tokens = [t for t in _VARIANT_TOKEN.findall(text) if not t.isspace()]
    pos = 0

    def parse_type() -> str:
        nonlocal pos
        word = tokens[pos]
        pos += 1
        upper = word.upper()
        if upper == "OBJECT":
            assert tokens[pos] == "<"
            pos += 1
            fields = []
            while tokens[pos] != ">":
                name = tokens[pos]
                pos += 1
                assert tokens[pos] == ":"
                pos += 1
                fields.append(f"{name if name.startswith('`') else '`' + name + '`'}: {parse_type()}")
                if tokens[pos] == ",":
                    pos += 1
            pos += 1
            return "STRUCT<" + ", ".join(fields) + ">" if fields else "STRING"
        if upper == "ARRAY":
            assert tokens[pos] == "<"
            pos += 1
            inner = parse_type()
            assert tokens[pos] == ">"
            pos += 1
            return f"ARRAY<{inner}>"
        if upper.startswith("DECIMAL") or upper in ("DOUBLE", "FLOAT"):
            return "DOUBLE"
        if upper in ("BIGINT", "INT", "SMALLINT", "TINYINT", "LONG"):
            return "BIGINT"
        if upper == "BOOLEAN":
            return "BOOLEAN"
        return "STRING"

    return parse_type()


def infer_json_schema(
    df: DataFrame, column: str, method: str = "first", order: str | Column | None = None
) -> T.StructType:
    """Struct type of the JSON objects in ``column``.

    ``method="first"`` infers from the first cell that is a JSON object (fields sorted by
    name, integers BIGINT, nulls STRING). ``method="merge"`` merges the types of every object
    cell with one distributed aggregate, so fields that appear only in later cells are kept.
    """
    if method == "first":
        sample = first_sample(df, column, order)
        ddl = df.sparkSession.range(1).select(F.schema_of_json(F.lit(sample)).alias("s")).first()["s"]
        return _struct_from_ddl(df, ddl)
    if method == "merge":
        row = (
            df.select(F.try_parse_json(F.col(column)).alias("_v"))
            .where(F.schema_of_variant("_v").startswith("OBJECT"))
            .agg(F.schema_of_variant_agg("_v").alias("s"))
            .first()
        )
        if row is None or row["s"] is None:
            raise NoSampleError(f"column {column} has no cell that parses as a JSON object")
        ddl = _variant_type_to_ddl(row["s"])
        if not ddl.startswith("STRUCT<"):
            raise NoSampleError(f"column {column} has no JSON object fields")
        return _struct_from_ddl(df, ddl)
    raise ValueError(f"unknown inference method {method!r}")


def schema_rows(schemas: Mapping[str, T.StructType]) -> list[tuple[str, str, str]]:
    """``(column_name, field_path, data_type)`` for each leaf field of each column schema."""
    return [
        (column, path, type_name(dtype))
        for column, schema in schemas.items()
        for path, dtype in leaf_fields(schema)
    ]


def parse_json_columns(
    df: DataFrame,
    schemas: Mapping[str, T.StructType | str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace each JSON text column by its parsed struct, in one projection.

    ``schemas`` maps a column to a StructType, or to ``"first"`` / ``"merge"`` to infer it.
    Unknown fields are dropped; absent, null or mistyped fields are NULL, and so are all
    fields of a blank or broken cell. No row is dropped. ``keep`` columns pass through first.
    """
    resolved: dict[str, T.StructType] = {}
    for column, schema in schemas.items():
        resolved[column] = (
            infer_json_schema(df, column, schema) if isinstance(schema, str) else schema
        )
    return with_json(df, {c: (c, s) for c, s in resolved.items()}, keep)


def flatten_structs(
    df: DataFrame, columns: Sequence[str] | None = None, prefix: bool = False
) -> DataFrame:
    """Expand struct columns one level into top-level columns, in column then field order.

    Fields are named without a prefix, or ``column_field`` with ``prefix=True``. A NULL struct
    gives NULL fields. Columns not listed (or not structs) pass through in place. Two output
    columns with the same name (case-sensitive) raise a ``ValueError`` naming them.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StructType)
    }
    out: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        if field.name in targets:
            if not isinstance(field.dataType, T.StructType):
                raise ValueError(f"column {field.name} is not a struct")
            for inner in field.dataType.fields:
                name = f"{field.name}_{inner.name}" if prefix else inner.name
                out.append(F.col(f"`{field.name}`").getField(inner.name).alias(name))
                names.append(name)
        else:
            out.append(F.col(f"`{field.name}`"))
            names.append(field.name)
    seen: dict[str, int] = {}
    for name in names:
        seen[name] = seen.get(name, 0) + 1
    clashes = sorted(n for n, k in seen.items() if k > 1)
    if clashes:
        raise ValueError(f"flattening gives duplicate column names: {', '.join(clashes)}")
    return df.select(*out)


def promote_nested_field(
    df: DataFrame, path: str = "key.host", name: str = "host", after: str | None = None
) -> DataFrame:
    """Lift the nested field ``path`` to a top-level column ``name`` and drop its parent.

    The value is NULL when the parent struct is NULL. An existing column called ``name`` is
    replaced in place; otherwise the new column goes right after ``after``, or last.
    """
    parent, _, field = path.partition(".")
    value = F.col(f"`{parent}`").getField(field).alias(name)
    cols: list[Column] = []
    placed = False
    for c in df.columns:
        if c == parent:
            continue
        if c == name:
            cols.append(value)
            placed = True
            continue
        cols.append(F.col(f"`{c}`"))
        if after is not None and c == after and name not in df.columns:
            cols.append(value)
            placed = True
    if not placed:
        cols.append(value)
    return df.select(*cols)


def leaf_occurrences(df: DataFrame, column: str, keep: Sequence[str] = (), max_depth: int | None = None) -> DataFrame:
    """One row per (cell, leaf field path) of the JSON objects in ``column``.

    Columns: ``keep`` columns, ``field_path`` (dotted), ``filled`` (value is not JSON null) and
    ``is_object``. Object values are descended into; depth is taken from the merged schema so
    the plan is built once, without a job per level.
    """
    if max_depth is None:
        try:
            schema = infer_json_schema(df, column, "merge")
        except NoSampleError:
            schema = T.StructType([])

        def depth(dt: T.DataType) -> int:
            if isinstance(dt, T.StructType) and dt.fields:
                return 1 + max(depth(f.dataType) for f in dt.fields)
            return 0

        max_depth = max(depth(schema), 1)
    base = df.select(*[F.col(c) for c in keep], F.try_parse_json(F.col(column)).alias("_v")).where(
        F.schema_of_variant("_v").startswith("OBJECT")
    )
    level = base.select(
        *keep,
        F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field_path", "_value"),
    )
    levels = []
    for _ in range(max_depth):
        level = level.withColumn("_kind", F.schema_of_variant("_value"))
        levels.append(level)
        level = level.where(F.col("_kind").startswith("OBJECT")).select(
            *keep,
            F.col("field_path").alias("_parent"),
            F.explode(F.try_variant_get("_value", "$", "map<string,variant>")).alias("_key", "_value"),
        ).select(*keep, F.concat_ws(".", "_parent", "_key").alias("field_path"), "_value")
    nodes = levels[0]
    for extra in levels[1:]:
        nodes = nodes.unionByName(extra)
    return nodes.select(
        *keep,
        "field_path",
        (F.col("_kind") != F.lit("VOID")).alias("filled"),
        F.col("_kind").startswith("OBJECT").alias("is_object"),
    )
