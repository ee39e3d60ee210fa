"""Safe arithmetic, and helpers for parsing and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INFINITY = float("inf")
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < _INFINITY, value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null unless ``denominator`` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def truncating_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal string such as ``-1.07`` as a double; null for any other input."""
    return F.when(text.rlike(rf"\A{_DECIMAL}\z"), text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Parse a string as a double (the inverse of :func:`format_float`); null for non-numeric input."""
    return F.when(
        text.rlike(rf"(?i)\A({_DECIMAL}(e[+-]?[0-9]+)?|nan|-?inf(inity)?)\z"),
        text.try_cast("double"),
    )


def format_float(value: Column) -> Column:
    """Format a double for the keyed store: ``1.5``, ``1.0``, ``0.0001``, ``1e-05``, ``nan``, ``-inf``."""
    return normalize_float_text(value.cast("string"))


def normalize_float_text(text: Column) -> Column:
    """Convert Spark's string representation of a double to the keyed store's format.

    Spark uses scientific notation outside [1e-3, 1e7). The store uses it only outside [1e-4, 1e16), and writes the
    exponent with a sign and at least two digits.
    """
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    fixed_point = F.regexp_replace(
        text.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    scientific = F.coalesce(
        _shortest_scientific_notation(text.try_cast("double")), text
    )
    formatted = F.when(exponent.between(-4, 15), fixed_point).otherwise(scientific)
    return (
        F.when(text.contains("E"), formatted)
        .when(text == "NaN", "nan")
        .when(
            text.endswith("Infinity"), F.replace(text, F.lit("Infinity"), F.lit("inf"))
        )
        .otherwise(text)
    )


def _shortest_scientific_notation(value: Column) -> Column:
    """Format with the fewest digits that round-trip. Java 17 sometimes prints extra digits at extreme magnitudes."""
    candidates = F.transform(
        F.lit([f"%.{digits}e" for digits in range(17)]),
        lambda pattern: F.printf(pattern, value),
    )
    return F.get(
        F.filter(candidates, lambda candidate: candidate.try_cast("double") == value), 0
    )


def uniform(*inputs: Column) -> Column:
    """Hash the inputs to a pseudo-random number in [0, 1) that is deterministic across retries and clusters."""
    return F.shiftrightunsigned(F.xxhash64(*inputs), 11) / float(2**53)
