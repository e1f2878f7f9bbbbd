"""Persistent surrogate-key maps: keys once given never change.

The ledger's dense keys are recomputed on every build, so one new entry
renumbers every later one. A stored key map instead keeps each tuple's key
forever and gives new tuples keys after the current maximum, in tuple order.
The map is a versioned layer table; each update publishes a new version and
never rewrites the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from razao.operators.keys import extend_key_map, key_map
from razao.sources.layers import current_paths, publish_table, read_layer_table

KEYS_LAYER = "keys"


def update_key_map(
    spark: SparkSession, root: str, name: str, tuples: DataFrame, cols: Sequence[str], key: str
) -> DataFrame:
    """Merge the distinct tuples of ``tuples`` into the stored map ``name`` and publish it.

    First run: dense keys 1..n. Later runs: existing keys kept, new tuples
    appended after the maximum. Rerunning with no new tuples publishes the
    same map.
    """
    cols = list(cols)
    if not current_paths(spark, root, KEYS_LAYER, name):
        merged = key_map(tuples, cols, key)
    else:
        merged = extend_key_map(read_layer_table(spark, root, KEYS_LAYER, name), tuples, cols, key)
    return publish_table(merged, root, KEYS_LAYER, name)
