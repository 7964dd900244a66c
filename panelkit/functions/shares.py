"""Row-wise totals over a group of columns, and each column's share of the total."""

from collections.abc import Iterable


def whole_total(members: Iterable[str]) -> str:
    """Sum the non-null values left to right as doubles, then truncate toward zero."""
    return (
        "bigint("
        + " + ".join(f"coalesce(double({member}), 0D)" for member in members)
        + ")"
    )


def sum_or_null(members: Iterable[str]) -> str:
    """Sum the values without casting. The result is null if any value is null."""
    return "(" + " + ".join(members) + ")"


def fractional_total(members: Iterable[str]) -> str:
    """Sum the values as doubles. The result is null if any value is null."""
    return sum_or_null(f"double({member})" for member in members)


def percent_share(member: str, total: str) -> str:
    """Return the truncated percentage, or 0 if `total` is zero or `member` is null.

    Division happens first, so floating-point error makes 29 out of 100 yield 28.
    """
    return f"if({total} = 0 OR {member} IS NULL, 0L, bigint({member} / {total} * 100))"


def fractional_share(member: str, total: str) -> str:
    """Return the unrounded share, or 0 if `total` is zero."""
    return f"if({total} = 0, 0D, {member} / {total})"


def floored_share(member: str, total: str) -> str:
    """Return the share rounded down: 1 if `member` accounts for all of a positive total, otherwise 0."""
    return f"floor({fractional_share(member, total)})"
