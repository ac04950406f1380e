"""SQL expression builders for sensor readings.

A reading is *missing* if it is null or NaN, and *valid* if it is neither missing nor infinite.
These expressions are applied to dozens or hundreds of columns, so they are built as SQL strings:
each needs a single JVM call, whereas Column arithmetic needs one per operator.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """Format a float as a SQL literal without losing precision."""
    return f"double('{value!r}')"


def is_valid(column: str) -> str:
    """Return an expression that is true for finite values and false otherwise."""
    return f"coalesce({_is_finite(column)}, false)"


def finite_or_null(column: str) -> str:
    """Return an expression that replaces non-finite values with null."""
    return f"if({_is_finite(column)}, {quote_identifier(column)}, null)"


def nan_to_null(column: str) -> str:
    """Return an expression that replaces NaN with null and preserves infinities."""
    return f"if(isnan({quote_identifier(column)}), null, {quote_identifier(column)})"


def min_max_denominator(lo: str, hi: str) -> str:
    """Return the min-max scaling denominator. It is 1 for a constant column, which is only shifted."""
    return f"if({hi} = {lo}, 1D, {hi} - {lo})"


def min_max_scale(value: str, lo: str, hi: str) -> str:
    """Return an expression that scales `value` so that `lo` maps to 0 and `hi` maps to 1."""
    return f"({value} - {lo}) / {min_max_denominator(lo, hi)}"


def transform_columns(
    df: DataFrame, columns: Iterable[str], expr_fn: Callable[[str], str]
) -> DataFrame:
    """Replace each of `columns` with `expr_fn(column)`, preserving column names and order."""
    target_columns = set(columns)
    return df.selectExpr(
        *(
            (
                f"{expr_fn(name)} AS {quote_identifier(name)}"
                if name in target_columns
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def build_unpivot_expr(
    label_col: str, fields_by_name: Mapping[str, Mapping[str, str]]
) -> str:
    """Build a `stack` expression with one row per name: the name in `label_col`, then its fields."""
    stack_args = [
        arg
        for name, fields in fields_by_name.items()
        for arg in (text(name), *fields.values())
    ]
    aliases = [label_col, *next(iter(fields_by_name.values()))]
    return f"stack({len(fields_by_name)}, {', '.join(stack_args)}) AS ({', '.join(map(quote_identifier, aliases))})"


def _is_finite(column: str) -> str:
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"abs({quote_identifier(column)}) < double('inf')"
