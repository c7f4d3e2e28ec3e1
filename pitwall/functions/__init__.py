"""Column expressions shared by the jobs; all are built-in Spark functions (no UDFs)."""

from pitwall.functions.expressions import (
    as_of_timestamp, clock_is_valid, full_name, lap_text_ms, race_start_timestamp,
    rescored_points, MODERN_POINTS_SCALE,
)

__all__ = ["as_of_timestamp", "clock_is_valid", "full_name", "lap_text_ms",
           "race_start_timestamp", "rescored_points", "MODERN_POINTS_SCALE"]
