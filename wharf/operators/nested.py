"""Nested records: flattening, exploding children, custom-field pivots and variants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wharf.names import col


def flatten_struct(df: DataFrame, sep: str = ".", prefix: str = "",
                   columns: list[str] | None = None) -> DataFrame:
    """Flatten struct columns recursively into ``parent<sep>child`` columns; arrays stay.

    One projection of field reads, so Catalyst prunes nested fields at the scan.
    """
    chosen = set(columns) if columns is not None else None

    def walk(c: Column, dtype, name: str, out: list) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f.dataType, f"{name}{sep}{f.name}", out)
        else:
            out.append(c.alias(prefix + name))

    out: list = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType) and (chosen is None or f.name in chosen):
            walk(col(f.name), f.dataType, f.name, out)
        else:
            out.append(col(f.name).alias(prefix + f.name if prefix else f.name))
    return df.select(*out)


def explode_children(df: DataFrame, array: str, fk_path: str, key: str = "id",
                     prefix: str | None = None) -> DataFrame:
    """One flat row per element of ``array``, keyed by the parent id read from the child.

    ``fk_path`` is the dotted path of the key inside the element; elements without it,
    and null or empty arrays, give no rows. Other members get ``prefix`` (default
    ``array + '_'``), nested structs flattened with ``_``.
    """
    prefix = f"{array}_" if prefix is None else prefix
    e = df.select(F.explode(col(array)).alias("e"))
    fk = F.col("e")
    for part in fk_path.split("."):
        fk = fk.getField(part)
    e = e.where(fk.isNotNull()).select(fk.alias(key), "e")
    return _flat_element(e, "e", prefix, key_cols=[key])


def _flat_element(df: DataFrame, element: str, prefix: str, key_cols: list[str],
                  skip: tuple[str, ...] = ()) -> DataFrame:
    etype = df.schema[element].dataType
    out = [F.col(k) for k in key_cols]

    def walk(c: Column, dtype, name: str) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(c.getField(f.name), f.dataType, f"{name}_{f.name}")
        else:
            out.append(c.alias(name))

    for f in etype.fields:
        if f.name in skip:
            continue
        walk(F.col(element).getField(f.name), f.dataType, prefix + f.name)
    return df.select(*out)


def explode_with_parent(df: DataFrame, array: str, key: str, prefix: str | None = None,
                        position: str | None = None) -> DataFrame:
    """One row per element of ``array`` carrying the parent's ``key``; null arrays give none.

    With ``position``, the element's index within its parent (from 0) is kept too.
    """
    prefix = f"{array}_" if prefix is None else prefix
    if position:
        e = df.select(col(key), F.posexplode(col(array)).alias(position, "e"))
        return _flat_element(e, "e", prefix, key_cols=[key, position])
    e = df.select(col(key), F.explode(col(array)).alias("e"))
    return _flat_element(e, "e", prefix, key_cols=[key])


def extract_dimension(df: DataFrame, struct: str, prefix: str | None = None) -> DataFrame:
    """Lift an embedded object into its own table: non-null, not all-null, deduplicated."""
    prefix = f"{struct}_" if prefix is None else prefix
    e = df.select(col(struct).alias("e")).where(F.col("e").isNotNull())
    flat = _flat_element(e, "e", prefix, key_cols=[])
    return flat.dropna(how="all").distinct()


def first_occurrence(entries: Column | str, key: str = "id") -> Column:
    """Keep the first element for each ``key`` value of an array of structs."""
    arr = F.col(entries) if isinstance(entries, str) else entries
    return F.filter(arr, lambda e, i: ~F.exists(
        F.slice(arr, F.lit(1), i), lambda x: x.getField(key).eqNullSafe(e.getField(key))))


def pivot_custom_fields(df: DataFrame, entries: str, columns: Mapping[int, str],
                        keep_unknown: str | None = "fields_unknown") -> DataFrame:
    """Turn ``entries`` (``array<struct<id, value>>``) into one text column per known id.

    ``columns`` maps field id to column name (from the field dictionary, which the
    driver holds: it is a few hundred rows at most). Matching is by id, never by
    position; the first entry of a repeated id wins. Entries whose id the dictionary
    lacks are kept as a JSON object in ``keep_unknown``. Row-local: no shuffle, no join.
    """
    entries_col = first_occurrence(col(entries))
    m = F.map_from_entries(F.transform(
        F.filter(entries_col, lambda e: e.getField("id").isNotNull()),
        lambda e: F.struct(e.getField("id").alias("k"), e.getField("value").alias("v"))))
    known = F.array(*[F.lit(int(i)) for i in columns]) if columns else F.array().cast("array<bigint>")
    cols = {name: F.try_element_at(F.col("__fields"), F.lit(int(fid)).cast("bigint"))
            for fid, name in columns.items()}
    out = df.withColumn("__fields", m).withColumns(cols)
    if keep_unknown:
        unknown = F.map_filter(F.col("__fields"), lambda k, v: ~F.array_contains(known, k))
        out = out.withColumn(keep_unknown, F.when(F.size(unknown) > 0, F.to_json(unknown)))
    return out.drop("__fields", entries)


def pivot_concat(df: DataFrame, keys: list[str], array: str, pivot_member: str,
                 value_member: str, values: list[str], group_member: str,
                 group_name: str, sep: str = " ") -> DataFrame:
    """Per row and distinct ``group_member`` of ``array``, one column per pivot value.

    Each column joins, in array order, the ``value_member`` of elements whose
    ``pivot_member`` equals that value (duplicates kept; null when none). Elements of one
    row stay in that row, so this needs no shuffle.
    """
    arr = col(array)
    groups = F.array_distinct(F.transform(arr, lambda e: e.getField(group_member)))

    def joined(g: Column, value: str) -> Column:
        picked = F.filter(arr, lambda e: e.getField(group_member).eqNullSafe(g)
                          & (e.getField(pivot_member) == value) & e.getField(value_member).isNotNull())
        return F.when(F.size(picked) > 0,
                      F.array_join(F.transform(picked, lambda e: e.getField(value_member)), sep))

    per_group = F.transform(groups, lambda g: F.struct(
        g.alias(group_name), *[joined(g, v).alias(v) for v in values]))
    return (df.select(*[col(k) for k in keys], F.explode(per_group).alias("g"))
            .select(*[col(k) for k in keys], "g.*"))


def unpivot_variants(df: DataFrame, keys: list[str], scalars: list[str],
                     measures: list[str], type_col: str = "type") -> DataFrame:
    """Object-valued measures (``map<string, value>``) become one row per inner key.

    The inner keys present in any non-null measure of a row name the rows (``type_col``);
    scalars repeat, and a measure lacking that key, or null, gives null.
    """
    keys_of = [F.coalesce(F.map_keys(col(m)), F.array().cast("array<string>")) for m in measures]
    types = F.array_distinct(F.flatten(F.array(*keys_of))) if keys_of else F.array()
    exploded = df.select(*[col(c) for c in keys + scalars + measures],
                         F.explode(types).alias(type_col))
    return exploded.select(*[col(c) for c in keys], col(type_col), *[col(c) for c in scalars],
                           *[F.try_element_at(col(m), col(type_col)).alias(m) for m in measures])
