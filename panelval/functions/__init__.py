"""Column expressions used by the operators; all run inside Spark's code generation."""

from panelval.functions.expressions import (
    amount_ok, parse_amount, parse_age, season_end_year, safe_div,
)

__all__ = ["amount_ok", "parse_amount", "parse_age", "season_end_year", "safe_div"]
