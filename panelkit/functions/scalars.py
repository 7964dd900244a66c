"""SQL expression builders for scalar values within a row."""

from collections.abc import Iterable, Mapping

from panelkit.functions.sql import Constant, literal

DAYS_PER_MONTH = 30
SECONDS_PER_DAY = 86_400


def recode(value: str, mapping: Mapping[Constant, Constant]) -> str:
    """Map `value` through a dictionary of Python constants. Unmapped values become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} END"


def count_flags(flags: Iterable[str]) -> str:
    """Count the flags that are exactly 'Yes'."""
    return "(" + " + ".join(f"int({flag} <=> 'Yes')" for flag in flags) + ")"


def any_flag(count: str, true_label: str = "Yes") -> str:
    """Return the string literal `true_label` if `count` is positive, otherwise 'No'."""
    return f"if({count} > 0, {literal(true_label)}, 'No')"


def tenure_months(start: str, end: str) -> str:
    """Convert the whole days between two dates to 30-day months. Negative if `end` precedes `start`."""
    return f"(datediff({end}, {start}) / {DAYS_PER_MONTH})"


def epoch_seconds(date_expr: str) -> str:
    """Return the Unix timestamp of a date at midnight UTC, regardless of the session time zone."""
    return f"(bigint(unix_date({date_expr})) * {SECONDS_PER_DAY})"


def last_character(value: str) -> str:
    return f"right(string({value}), 1)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or the dividend if the divisor is zero."""
    return f"if({divisor} = 0, {dividend}, {dividend} / {divisor})"


def clip_to_bounds(value: str, lower: str, upper: str) -> str:
    """Clip to the lower bound, then to the upper bound. Null bounds are ignored and null values stay null."""
    return f"if({value} IS NULL, NULL, least(greatest({value}, {lower}), {upper}))"


def rounded_percentage(count: str, total: str) -> str:
    """Return 100 * count / total to one decimal place, using integer arithmetic for exact half-up rounding."""
    return f"(((2000 * {count} + {total}) div (2 * {total})) / 10D)"


def decile(first_rank: str, last_rank: str, n_values: str) -> str:
    """Return the decile (1 is highest) of ties spanning ascending ranks `first_rank` to `last_rank` of `n_values`.

    Unlike with `ntile` and `percent_rank`, ties share their mean rank and bins are right-closed.
    """
    return (
        f"int(11 - (5 * ({first_rank} + {last_rank}) + {n_values} - 1) div {n_values})"
    )
