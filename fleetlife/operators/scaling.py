"""Min-max scaling with separate ranges for every dataset.

Fitted ranges are a table with one row per dataset and a `{column}_range` struct per column, so
they can be stored and joined like any other table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.readings import (
    min_max_scale,
    build_unpivot_expr,
    quote_identifier,
    min_max_denominator,
    transform_columns,
    finite_or_null,
)
from fleetlife.operators.lookup import Lookup
from fleetlife.schema import DATASET_COL, require_columns

_RANGE_SUFFIX = "_range"


def fit_ranges(
    df: DataFrame, columns: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Compute each column's min and max valid value per dataset. Duplicates don't affect them.

    `also` lists additional per-dataset aggregates to compute in the same scan.
    """

    def range_aggregate(column: str) -> Column:
        valid_sql = finite_or_null(column)
        return expr(
            f"struct(min({valid_sql}) AS lo, max({valid_sql}) AS hi) AS {range_struct_sql(column)}"
        )

    return df.groupBy(DATASET_COL).agg(*map(range_aggregate, columns), *also)


def range_struct_sql(column: str) -> str:
    """Return the quoted name of the struct that holds a column's `lo` and `hi`."""
    return quote_identifier(column + _RANGE_SUFFIX)


def get_range_columns(ranges: DataFrame) -> list[str]:
    """Return the names of the columns that have a fitted range."""
    return [
        name.removesuffix(_RANGE_SUFFIX)
        for name in ranges.columns
        if name.endswith(_RANGE_SUFFIX)
    ]


def unpivot_ranges(ranges: DataFrame, name_col: str) -> DataFrame:
    """Unpivot ranges to one row per dataset and column, with `name_col`, `lo` and `hi`."""
    fields = {
        column: {bound: f"{range_struct_sql(column)}.{bound}" for bound in ("lo", "hi")}
        for column in get_range_columns(ranges)
    }
    return ranges.selectExpr(DATASET_COL, build_unpivot_expr(name_col, fields)).filter(
        "lo IS NOT NULL"
    )


class Scaler:
    """Applies fitted ranges to a batch or streaming DataFrame without refitting."""

    def __init__(self, ranges: DataFrame):
        self.columns = get_range_columns(ranges)
        range_structs = [range_struct_sql(column) for column in self.columns]
        mins_sql = ", ".join(f"{struct}.lo" for struct in range_structs)
        widths_sql = ", ".join(
            min_max_denominator(f"{struct}.lo", f"{struct}.hi")
            for struct in range_structs
        )
        params_df = ranges.selectExpr(
            DATASET_COL, f"array({mins_sql}) AS _lo", f"array({widths_sql}) AS _width"
        )
        self._terms = Lookup.of(params_df, [DATASET_COL])

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values.

        A constant column becomes 0, and unseen data may fall outside [0, 1]. The result is null for
        an invalid value, or if its dataset has no range for the column.
        """
        require_columns(df.columns, self.columns)

        def scale_sql(column: str) -> str:
            index = self.columns.index(column)
            value = f"(({quote_identifier(column)} - _lo[{index}]) / _width[{index}])"
            # 0 * infinity is NaN, so infinities also become null. Using the value twice also makes
            # Spark generate a small method per column, several times faster than one long method.
            return f"nanvl({value} + 0 * {value}, null)"

        joined_df = self._terms.join(df, "left")
        return transform_columns(joined_df, self.columns, scale_sql).selectExpr(
            *map(quote_identifier, df.columns)
        )


def scaling_effect(
    observed_ranges: DataFrame, fitted_ranges: DataFrame, name_col: str
) -> DataFrame:
    """Return the `observed_ranges` before and after scaling with `fitted_ranges`."""
    before_df = unpivot_ranges(observed_ranges, name_col).toDF(
        DATASET_COL, name_col, "min_before", "max_before"
    )
    return before_df.join(
        unpivot_ranges(fitted_ranges, name_col), [DATASET_COL, name_col], "left"
    ).selectExpr(
        *before_df.columns,
        f"{min_max_scale('min_before', 'lo', 'hi')} AS min_after",
        f"{min_max_scale('max_before', 'lo', 'hi')} AS max_after",
    )
