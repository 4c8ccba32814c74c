"""Generate the warehouse's data dictionary from the catalog."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, isnull

from crewledger.datatypes import BIGINT, STRING, build_schema
from crewledger.glossary import DESCRIPTION_KEY
from crewledger.plans.build import Warehouse
from crewledger.plans.gates import list_declared_tests
from crewledger.plans.namespaces import get_qualified_name, reading_by_name
from crewledger.plans.relations import RELATIONS
from crewledger.session import run_concurrently
from crewledger.sources.literals import create_literal_df
from crewledger.sources.names import QualifiedName

_DICTIONARY_SCHEMA = build_schema(
    layer=STRING,
    relation=STRING,
    column_name=STRING,
    data_type=STRING,
    description=STRING,
    mutability=STRING,
    tests=BIGINT,
    null_rows=BIGINT,
)


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Register the warehouse and return one row per column, as read back through the catalog."""
    spark = warehouse.spark
    test_counts = Counter(list_declared_tests())

    def describe_columns(name: str) -> list[tuple]:
        qualified_name = get_qualified_name(warehouse, name)
        df = spark.table(qualified_name)
        tags = QualifiedName(spark, qualified_name).tags()
        null_counts = df.agg(
            *[count_if(isnull(column)) for column in df.columns]
        ).first()
        return [
            (
                RELATIONS[name].layer,
                name,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get(DESCRIPTION_KEY),
                tags.get(field.name),
                test_counts[name, field.name],
                null_count,
            )
            for field, null_count in zip(df.schema, null_counts)
        ]

    relation_names = warehouse.published()
    with reading_by_name(warehouse):
        entries = run_concurrently(spark, describe_columns, relation_names)
    return create_literal_df(
        spark, [row for rows in entries.values() for row in rows], _DICTIONARY_SCHEMA
    )
