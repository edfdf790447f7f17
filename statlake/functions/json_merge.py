"""Deep merge of JSON documents, as an Arrow-batched pandas UDF.

A recursive merge of two arbitrary documents has no native Spark expression,
so it is a small per-row helper; Spark still partitions, joins and shuffles
the documents around it.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deep_merge(left, right):
    """Objects merge key by key, recursively; in every other case the right side
    wins, including arrays (replaced, not concatenated) and explicit nulls."""
    if isinstance(left, dict) and isinstance(right, dict):
        out = dict(left)
        for key, value in right.items():
            out[key] = deep_merge(left[key], value) if key in left else value
        return out
    return right


def _parsed(text: str | None):
    """A document and what is wrong with it; one that is missing or malformed is ``{}``."""
    try:
        return (json.loads(text) if isinstance(text, str) else {}), None
    except (ValueError, RecursionError) as error:
        return {}, str(error)


@F.pandas_udf(StructType([StructField(name, StringType()) for name in ("merged", "left_fault", "right_fault")]))
def merge_json(left: pd.Series, right: pd.Series) -> pd.DataFrame:
    """Deep-merge two columns of JSON text; a null or malformed side counts as ``{}`` and its fault is told."""
    rows = []
    for (a, fault_a), (b, fault_b) in zip(map(_parsed, left), map(_parsed, right)):
        rows.append((json.dumps(deep_merge(a, b), ensure_ascii=False, separators=(",", ":")), fault_a, fault_b))
    return pd.DataFrame(rows, columns=["merged", "left_fault", "right_fault"])
