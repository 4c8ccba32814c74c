"""Mutability tags, stored in column metadata so they are persisted with the table.

Model developers use them to distinguish stable features from those that need point-in-time
handling, and to restrict what-if scenarios to mutable features.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from crewledger.operators.frames import alias_columns, union_all

MUTABILITY_TAGS = ("immutable", "slowly_mutable", "mutable", "label")
IMMUTABLE, SLOWLY_MUTABLE, MUTABLE, LABEL = MUTABILITY_TAGS
_METADATA_KEY = "mutability"


def with_tags(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Add mutability tags to columns. Apply last, since most expressions drop column metadata."""
    return df.select(
        *[
            (
                col(name).alias(name, metadata={_METADATA_KEY: tags[name]})
                if name in tags
                else name
            )
            for name in df.columns
        ]
    )


def get_column_tags(df: DataFrame) -> dict[str, str]:
    """Return the tag of each tagged column, in column order."""
    return {
        f.name: f.metadata[_METADATA_KEY]
        for f in df.schema
        if _METADATA_KEY in f.metadata
    }


def get_tagged_columns(df: DataFrame, tags: Collection[str]) -> list[str]:
    """Return the names of the columns that have any of the given tags."""
    if unknown := set(tags) - set(MUTABILITY_TAGS):
        raise ValueError(
            f"unknown tags {sorted(unknown)}; choose from {MUTABILITY_TAGS}"
        )
    return [name for name, tag in get_column_tags(df).items() if tag in tags]


def build_tag_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per tagged column with its data type, tag and non-null count."""

    def build_entries(relation: str, df: DataFrame) -> DataFrame:
        entries = [
            alias_columns(
                relation=lit(relation),
                column_name=lit(name),
                data_type=lit(df.schema[name].dataType.simpleString()),
                mutability=lit(tag),
                non_null_rows=count(name),
            )
            for name, tag in get_column_tags(df).items()
        ]
        return df.agg(array(*map(struct, entries)).alias("all")).select(inline("all"))

    return union_all(build_entries(relation, df) for relation, df in tables.items())
