"""Pair each document with the next one without a single-partition sort."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lead,
    lit,
    posexplode,
    xxhash64,
)

from crewledger.llm.batches import text_or_empty

BLOCKS_PER_TASK = 8


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the next text by id (nulls first), then text.

    Sampled ids range-partition the table into blocks. Rows on a block's lower bound are also copied
    to the end of the previous block, wrapping around to the last, so texts are shuffled only once.
    """
    sort_key = coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("place")
    docs = documents.select("doc_id", sort_key, text_or_empty("text").alias("text"))
    n_blocks = BLOCKS_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_hash = xxhash64("place")
    sampled = docs.select("place").distinct().orderBy(sample_hash).limit(n_blocks)
    lower_bounds = (
        sampled.union(docs.agg(F.min("place"))).dropna().toArrow()[0].to_numpy()
    )
    lower_bounds = np.unique(lower_bounds)

    @arrow_udf("array<long>")
    def assign_blocks(keys: pa.Array) -> pa.Array:
        block_ids = np.searchsorted(lower_bounds, keys, side="right") - 1
        is_boundary = lower_bounds[block_ids] == keys.to_numpy()
        return pa.array(
            [
                [i, (i - 1) % len(lower_bounds)][: 1 + replicate]
                for i, replicate in zip(block_ids, is_boundary)
            ]
        )

    exploded = docs.select(
        "*", posexplode(assign_blocks("place")).alias("is_visitor", "block")
    )
    block_window = Window.partitionBy("block").orderBy("is_visitor", "place", "text")
    paired = exploded.withColumn("next_text", lead("text").over(block_window))
    return paired.filter("is_visitor = 0").select("doc_id", "text", "next_text")
