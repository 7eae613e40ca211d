"""Small helpers shared by the reference SQL texts (DuckDB dialect)."""

from __future__ import annotations


def half_up(num: str, den: str, factor: int = 100) -> str:
    """SQL for ``factor * num / den`` rounded half away from zero, as DECIMAL(38,2) hundredths.

    ``num`` and ``den`` must be whole-number expressions; ``factor`` is 100 for a plain
    ratio to 2 places and 10000 for a percentage to 2 places.  Integer arithmetic keeps
    it exact, where DuckDB would divide decimals as doubles.
    """
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
            f"((abs({n}) * {2 * factor} + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL(38,2)) END)")
