"""Statistics over a short `array<double>`, such as one client's monthly amounts.

Sorting nine values within a row is far cheaper than a percentile aggregate per client and column. Values are summed
in sorted order, so results do not depend on input row order.
"""

from panelkit.functions.sql import array_of, let_binding, literal

# Column name suffixes, in the order returned by `statistics`.
STATISTICS = ("sum", "amax", "min", "mean", "median", "count_nonzero", "var")


def sorted_non_null(series: str) -> str:
    """Return the non-null values in ascending order."""
    return f"sort_array(filter({series}, item -> item IS NOT NULL))"


def first_non_null_element(series: str) -> str:
    return f"get(filter({series}, item -> item IS NOT NULL), 0)"


def sorted_distinct(series: str) -> str:
    """Return the distinct non-null values in ascending order. Adding zero normalizes -0.0 to 0.0."""
    return f"array_distinct(transform({sorted_non_null(series)}, item -> item + 0D))"


def total(values: str) -> str:
    """Return the sum of a null-free array, or 0 if it is empty."""
    return f"aggregate({values}, 0D, (so_far, item) -> so_far + item)"


def mean(values: str) -> str:
    """Return the mean of a null-free array, or null if it is empty."""
    return f"if(size({values}) = 0, NULL, {total(values)} / size({values}))"


def linear_interpolate(lower: str, upper: str, position: str) -> str:
    """Interpolate at a fractional position between the values at the adjacent integer positions."""
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def quantile(values: str, probability: float) -> str:
    """Return the linearly interpolated quantile of a sorted, null-free array, or null if it is empty."""
    position = f"({literal(float(probability))} * (size({values}) - 1))"
    return linear_interpolate(
        f"get({values}, int(floor({position})))",
        f"get({values}, int(ceil({position})))",
        position,
    )


def statistics(series: str) -> str:
    """Compute the seven `STATISTICS` as an array of doubles.

    All ignore nulls except `count_nonzero`, which counts them as nonzero. `var` is the sample variance,
    and is exactly 0 when all values are equal.
    """
    min_value = "get(known, 0)"
    max_value = "get(known, size(known) - 1)"
    median = "(get(known, int((size(known) - 1) div 2)) + get(known, int(size(known) div 2))) / 2"
    sum_of_squares = "aggregate(known, 0D, (so_far, item) -> so_far + (item - average) * (item - average))"
    variance = f"""CASE WHEN size(known) < 2 THEN NULL WHEN {min_value} = {max_value} THEN 0D
        ELSE {sum_of_squares} / (size(known) - 1) END"""
    nonzero_count = f"double(size(array_remove({series}, 0D)))"

    result = array_of(
        ["summed", max_value, min_value, "average", median, nonzero_count, variance]
    )
    result = let_binding(
        "average", "if(size(known) = 0, NULL, summed / size(known))", result
    )
    result = let_binding("summed", total("known"), result)
    return let_binding("known", sorted_non_null(series), result)
