"""Sync a subset of a table to a desired state by applying only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.storage.keyed_table import KeyedTable
from tapetalk.workspace import cached


def diff_rows(
    existing_df: DataFrame, desired_df: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    """Return each changed row's key, ``old`` and ``new`` value structs, and ``action``: insert, update or delete."""
    value_struct = F.struct(
        *(column for column in desired_df.columns if column not in key_columns)
    )
    return (
        existing_df.select(*key_columns, value_struct.alias("old"))
        .join(
            desired_df.select(*key_columns, value_struct.alias("new")),
            list(key_columns),
            "full",
        )
        .filter("NOT old <=> new")
        .withColumn(
            "action",
            F.when(F.isnull("old"), "insert")
            .when(F.isnull("new"), "delete")
            .otherwise("update"),
        )
    )


def synchronise(
    table: KeyedTable, existing_df: DataFrame, desired_df: DataFrame
) -> None:
    """Atomically replace ``existing_df``, a subset of the table's rows, with ``desired_df``."""
    if table.is_empty():
        table.upsert(desired_df)
        return
    key_columns = table.spec.key
    with cached(diff_rows(existing_df, desired_df, key_columns)) as changes_df:
        upserts_df = changes_df.filter("action != 'delete'").select(
            *key_columns, "new.*"
        )
        if changes_df.filter("action = 'delete'").isEmpty():
            table.upsert(upserts_df)
        else:
            table.replace_keys(changes_df.select(*key_columns), upserts_df)
