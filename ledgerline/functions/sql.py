"""Building blocks for the DuckDB statements that state what a query returns.

DuckDB averages and divides decimals in floating point, so these snippets do
the arithmetic on scaled integers and round half away from zero, matching
Spark's decimal ``avg`` and ``round``.
"""

from __future__ import annotations


def exact_mean(x: str, scale_in: int, scale_out: int, precision: int) -> str:
    """SQL for the mean of decimal ``x`` rounded half away from zero to ``scale_out``."""
    num = f"SUM(CAST({x} * {10 ** scale_in} AS HUGEINT)) * {10 ** (scale_out - scale_in)}"
    n = f"COUNT({x})"
    q = f"sign({num}) * ((2 * abs({num}) + {n}) // NULLIF(2 * {n}, 0))"
    unit = f"CAST({1 / 10 ** scale_out:.{scale_out}f} AS DECIMAL({scale_out + 1},{scale_out}))"
    return (
        f"CAST(CAST({q} AS DECIMAL(30,0)) * {unit} AS DECIMAL({precision},{scale_out}))"
    )
