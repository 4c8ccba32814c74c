"""Tests for the size of the Arrow batches sent to Python workers."""

import pytest

from crewledger.llm.batches import reduce_partitions


@pytest.mark.parametrize(("setting", "megabytes"), [(None, 13), ("3m", 4)])
def test_batch_size_uses_small_default_unless_configured(spark, setting, megabytes):
    session = spark.newSession()
    if setting:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", setting)
    texts_df = session.range(30, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS text"
    )
    sizes_df = reduce_partitions(
        texts_df,
        lambda batches: ([[len(batch)]] for (batch,) in batches),
        "rows long",
        1 << 30,
    )
    assert max(row.rows for row in sizes_df.collect()) == megabytes
