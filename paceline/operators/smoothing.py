"""Exponential smoothing over per-person daily series.

The recursion ``y[t] = y[t-1] + alpha * (x[t] - y[t-1])`` has no built-in
Spark form; it runs as ``applyInPandas`` per person on the already
aggregated daily series (one row per date, so a group is bounded by the
person's calendar span, never by their raw record count).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def ewm_from(values: np.ndarray, alpha: float, start: float | None) -> np.ndarray:
    """Exponentially weighted values; ``start=None`` seeds with the first value."""
    series = pd.Series(values, dtype="float64")
    if start is None:
        return series.ewm(alpha=alpha, adjust=False).mean().to_numpy()
    seeded = pd.concat([pd.Series([start], dtype="float64"), series], ignore_index=True)
    return seeded.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def smooth_per_key(df: DataFrame, key: str, order: str, value: str,
                   outputs: dict[str, tuple[float, float | None]], schema: str) -> DataFrame:
    """Add one smoothed column per ``outputs`` entry ``name: (alpha, start)``."""

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        vals = pdf[value].to_numpy(dtype="float64")
        for name, (alpha, start) in outputs.items():
            pdf[name] = ewm_from(vals, alpha, start)
        return pdf

    return df.groupBy(key).applyInPandas(per_group, schema)
