"""Struct, array and JSON reshaping.

Lists stay nested until the last projection.  Widening an array into numbered
columns needs its width; ``max_array_sizes`` finds every width in one
aggregate, and callers that know the width pass it instead.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.sources.schemas import GEOCODE


def _field_type(df: DataFrame, path: str) -> T.DataType:
    t: T.DataType = df.schema
    for part in path.split("."):
        assert isinstance(t, T.StructType)
        t = t[part].dataType
    return t


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand struct columns one level into ``parent_child``; plain columns first."""
    plain, expanded = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            expanded += [F.col(f"`{f.name}`.`{c.name}`").alias(f"{f.name}{sep}{c.name}")
                         for c in f.dataType.fields]
        else:
            plain.append(F.col(f"`{f.name}`"))
    return df.select(*plain, *expanded)


def flatten_all(df: DataFrame, sep: str = "_") -> DataFrame:
    """Repeat until flat: structs become columns, array elements become rows.

    Sibling arrays multiply; an empty or NULL array keeps one row holding NULL.
    """
    while True:
        fields = df.schema.fields
        arrays = [f.name for f in fields if isinstance(f.dataType, T.ArrayType)]
        structs = [f.name for f in fields if isinstance(f.dataType, T.StructType)]
        if not arrays and not structs:
            return df
        if structs:
            df = flatten_structs(df, sep)
            continue
        name = arrays[0]
        df = df.withColumn(name, F.explode_outer(F.col(f"`{name}`")))


def widen_array(df: DataFrame, col: str, width: int, name: str | None = None, sep: str = "_",
                fields: Sequence[str] | None = None) -> DataFrame:
    """Spread an array over ``name_0 ... name_{width-1}``, padded with NULL.

    Struct elements give ``name_i_field`` for each field (or only ``fields``).
    Row count is unchanged and elements past ``width`` are cut.
    """
    name = name or col.replace(".", sep)
    arr = F.col(col)
    elem = _field_type(df, col)
    assert isinstance(elem, T.ArrayType)
    out: list[Column] = []
    for i in range(width):
        item = F.get(arr, i)
        if isinstance(elem.elementType, T.StructType):
            for f in elem.elementType.fields:
                if fields is None or f.name in fields:
                    out.append(item.getField(f.name).alias(f"{name}{sep}{i}{sep}{f.name}"))
        else:
            out.append(item.alias(f"{name}{sep}{i}"))
    return df.select("*", *out)


def widen_array_fields(df: DataFrame, col: str, fields: Sequence[str], width: int,
                       name: str | None = None, sep: str = "_") -> DataFrame:
    """Take each field of an array of structs as its own array, then widen it.

    Gives ``name_field_i`` columns, field by field.
    """
    name = name or col.replace(".", sep)
    out: list[Column] = []
    for f in fields:
        arr = F.col(col).getField(f)
        out += [F.get(arr, i).alias(f"{name}{sep}{f}{sep}{i}") for i in range(width)]
    return df.select("*", *out)


def max_array_sizes(df: DataFrame, cols: dict[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Longest array per column (NULL arrays count 0), in one aggregate.

    ``cols`` maps output names to array column paths.
    """
    aggs = [F.coalesce(F.max(F.coalesce(F.size(F.col(p)), F.lit(0))), F.lit(0)).cast("int").alias(n)
            for n, p in cols.items()]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def parse_geocode(c: Column | str) -> Column:
    """A geocoder answer as a struct; empty, NULL or broken JSON gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    text = F.when(F.trim(col) != "", col)
    return F.from_json(text, GEOCODE, {"mode": "PERMISSIVE"})


def _geo_columns(g: Column, prefix: str, sep: str, types_width: int, comp_width: int,
                 comp_types_width: int) -> list[Column]:
    cols = [
        g.getField("formatted_address").alias(f"{prefix}{sep}formatted_address"),
        g.getField("place_id").alias(f"{prefix}{sep}place_id"),
        g["geometry"]["location_type"].alias(f"{prefix}{sep}location_type"),
        g["geometry"]["location"]["lat"].alias(f"{prefix}{sep}latitude"),
        g["geometry"]["location"]["lng"].alias(f"{prefix}{sep}longitude"),
    ]
    for box in ("viewport", "bounds"):
        for corner in ("northeast", "southwest"):
            for axis, short in (("latitude", "lat"), ("longitude", "lng")):
                cols.append(g["geometry"][box][corner][short].alias(f"{prefix}{sep}{box}{sep}{corner}{sep}{axis}"))
    for j in range(types_width):
        cols.append(F.get(g["types"], j).alias(f"{prefix}{sep}types_array{sep}{j}"))
    for j in range(comp_width):
        comp = F.get(g["address_components"], j)
        base = f"{prefix}{sep}address_components_array{sep}{j}"
        cols.append(comp["long_name"].alias(f"{base}{sep}long_name"))
        cols.append(comp["short_name"].alias(f"{base}{sep}short_name"))
        for k in range(comp_types_width):
            cols.append(F.get(comp["types"], k).alias(f"{base}{sep}types{sep}{k}"))
    return cols


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def geocode_dictionary(addresses: DataFrame, col: str = "address") -> DataFrame:
    """(AddressKey, Geocode): every distinct geocoder answer, parsed once."""
    # Distinct texts are found by hashing, which keeps each once; any_value would sort every repeated text.
    distinct = addresses.where(F.col(col).isNotNull()).select(_text_key(F.col(col)).alias("AddressKey"), F.col(col).alias("text")).distinct()
    return distinct.select("AddressKey", parse_geocode("text").alias("Geocode"))


def join_geocode(df: DataFrame, address: Column, dictionary: DataFrame) -> DataFrame:
    """``df`` with the column Geocode, its address as the dictionary has it; NULL where there is none."""
    return df.withColumn("AddressKey", _text_key(address)).join(dictionary, "AddressKey", "left").drop("AddressKey")


def join_list_geocodes(df: DataFrame, col: str, dictionary: DataFrame) -> DataFrame:
    """``df`` with the address of every location in the list ``col`` parsed.

    The same list stands in many rows, so each distinct one is put together once
    and joined back by its digest; no other column takes part.
    """
    fields = [f.name for f in df.schema[col].dataType.elementType if f.name != "address"]
    keyed = df.withColumn("_list", _text_key(F.to_json(col, {"ignoreNullFields": "false"})))
    # Repeated lists go by hashing before any_value, which sorts its input.
    lists = keyed.select("_list", col).distinct().groupBy("_list").agg(F.any_value(col).alias("_items")).select("_list", F.posexplode("_items").alias("_at", "_item"))
    located = join_geocode(lists, F.col("_item.address"), dictionary)
    item = F.struct("_at", *[F.col(f"_item.{f}").alias(f) for f in fields], F.col("Geocode").alias("address"))
    # Positions differ, so the address, which holds no order, never decides one.
    items = located.groupBy("_list").agg(F.array_sort(F.collect_list(item)).alias(col))
    return keyed.drop(col).join(items, "_list", "left").drop("_list").select(*df.columns)


def geocode_columns(df: DataFrame, answer: Column, prefix: str, sep: str = "_", types_width: int = 2,
                    comp_width: int = 6, comp_types_width: int = 3) -> DataFrame:
    """Unpack a parsed geocoder answer into typed columns.

    Formatted address, place id, location type, coordinates, viewport and
    bounds corners, widened types, and widened components with their own types.
    """
    return df.select("*", *_geo_columns(answer, prefix, sep, types_width, comp_width, comp_types_width))


def without_fields(value: Column, kind: T.DataType, names: Collection[str]) -> Column:
    """A nested value without the named struct fields, at any level; NULLs stay NULL."""
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda e: without_fields(e, kind.elementType, names))
    if isinstance(kind, T.StructType):
        left = [without_fields(value[f.name], f.dataType, names).alias(f.name) for f in kind if f.name not in names]
        return F.when(value.isNotNull(), F.struct(*left))
    return value
