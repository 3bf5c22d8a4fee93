"""User ids replaced by pseudonyms, wherever text may hold them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

#: 'u-' and a whole run of digits, not part of a longer word.
USER_ID = r"(?<![A-Za-z0-9_-])u-[0-9]++(?![A-Za-z_])"


def pseudonym(user: Column, key: str) -> Column:
    """The same name for the same id and key. Without the key, trying out all ids doesn't tell whose it is."""
    return F.concat(F.lit("user_"), F.substring(F.sha2(F.concat(F.lit(key), F.sha2(F.concat(F.lit(key), user), 256)), 256), 1, 32))


def _has_text(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(_has_text(f.dataType) for f in kind)
    return isinstance(kind, StringType) or isinstance(kind, ArrayType) and _has_text(kind.elementType) or isinstance(kind, MapType) and _has_text(kind.valueType)


def _with_texts(value: Column, kind: DataType, change: Callable[[Column], Column]) -> Column:
    """``value`` with every text in it changed; keys of maps stay."""
    if not _has_text(kind):
        return value
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda x: _with_texts(x, kind.elementType, change))
    if isinstance(kind, MapType):
        return F.transform_values(value, lambda k, x: _with_texts(x, kind.valueType, change))
    if isinstance(kind, StructType):
        return F.when(value.isNotNull(), F.struct(*[_with_texts(value[f.name], f.dataType, change).alias(f.name) for f in kind]))
    return change(value)


def _texts(value: Column, kind: DataType) -> list[Column]:
    """Arrays that together hold every text in ``value``."""
    if not _has_text(kind):
        return []
    if isinstance(kind, StructType):
        return [texts for f in kind for texts in _texts(value[f.name], f.dataType)]
    if isinstance(kind, (ArrayType, MapType)):
        inner, items = (kind.elementType, value) if isinstance(kind, ArrayType) else (kind.valueType, F.map_values(value))
        return [F.flatten(F.transform(items, lambda x: F.coalesce(F.concat(*_texts(x, inner)), F.array().cast("array<string>"))))]
    return [F.array(value)]


def pseudonymize(df: DataFrame, key: str) -> DataFrame:
    """``df`` with each user id in its texts, map values and nested fields replaced by its pseudonym."""

    def change(text: Column) -> Column:
        users = F.regexp_extract_all(text, F.lit(USER_ID), F.lit(0))
        parts = F.zip_with(F.split(text, USER_ID, -1), users, lambda part, user: F.concat(part, F.coalesce(pseudonym(user, key), F.lit(""))))
        return F.when(text.rlike(USER_ID), F.array_join(parts, "")).otherwise(text)

    return df.select(*[_with_texts(F.col(f.name), f.dataType, change).alias(f.name) for f in df.schema])


def users(df: DataFrame, key: str, name: str) -> DataFrame:
    """(pseudonym, ``name``): in how many rows of ``df`` each user id stands."""
    found = [F.coalesce(F.flatten(F.transform(F.array_compact(texts), lambda x: F.regexp_extract_all(x, F.lit(USER_ID), F.lit(0)))), F.array().cast("array<string>"))
             for f in df.schema for texts in _texts(F.col(f.name), f.dataType)]
    rows = df.select(F.explode(F.array_distinct(F.concat(*found))).alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias(name))
    return rows.select(pseudonym(F.col("user"), key).alias("pseudonym"), name)
