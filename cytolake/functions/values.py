"""Column expressions for numeric scalars and vectors."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_LIMIT = 10.0


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. False for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def is_valid_count(value: Column) -> Column:
    """Check whether a count is finite and positive. Supports Parquet predicate pushdown."""
    return (value > 0) & (value < math.inf)


def finite_or_zero(value: Column) -> Column:
    return F.when(is_finite(value), value).otherwise(0.0)


def percentage(part: Column, total: Column, default: float = math.nan) -> Column:
    return F.when(total != 0, part * 100 / total).otherwise(default)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def clipped_z_score(
    value: Column, mean: Column, sd: Column, limit: float = SCALE_LIMIT
) -> Column:
    """Compute a z-score clipped to ``[-limit, limit]``."""
    return F.greatest(F.least((value - mean) / sd, F.lit(limit)), F.lit(-limit))


def two_sided_p_value(z_score: Column) -> Column:
    """Compute the two-sided p-value of a z-score. Uses a UDF because Spark SQL has no ``erfc``."""

    @F.arrow_udf("double")
    def erfc(values: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                map(math.erfc, values.to_numpy(zero_copy_only=False)), np.float64
            )
        )

    return erfc(F.abs(z_score) / math.sqrt(2))


def is_finite_vector(vector: Column, n_dims: int) -> Column:
    """Check whether an array has exactly ``n_dims`` elements, all of them finite."""
    return F.coalesce(
        (F.size(vector) == n_dims) & F.forall(vector, is_finite), F.lit(False)
    )


def unit_vector(vector: Column) -> Column:
    """Scale a vector to unit L2 norm, leaving an all-zero vector unchanged."""

    def normalize(sum_sq: Column) -> Column:
        return F.when(
            sum_sq > 0, F.transform(vector, lambda x: x / F.sqrt(sum_sq))
        ).otherwise(vector)

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalize)


def euclidean_distance(left: Column, right: Column) -> Column:
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal of strings, finite numbers or structs from JSON, avoiding one call per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
