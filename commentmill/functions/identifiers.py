"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, md5, regexp_replace, to_json


def row_uuid(*key_columns: Column) -> Column:
    """Generate a lower-case UUID: random without key columns, otherwise name-based and deterministic across replays.

    Keys that differ in any column produce different ids; null is distinct from an empty string.
    """
    if not key_columns:
        return expr("uuid()")
    digest = md5(to_json(array(*(column.cast("string") for column in key_columns))))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
