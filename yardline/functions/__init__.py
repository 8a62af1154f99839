"""Column expressions shared across operators."""

from yardline.functions.columns import (
    garbage_time,
    latest_by,
    normal_cdf,
    safe_corr,
    surrogate_key,
)

__all__ = ["garbage_time", "latest_by", "normal_cdf", "safe_corr", "surrogate_key"]
