"""Equal-width histograms over each group's value range.

Empty bins are kept, the last bin includes the maximum, and a constant group gets a range of width
1 centred on its value. Counts are partially aggregated, so only bin counts are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fleetlife.functions.readings import is_valid, quote_identifier
from fleetlife.operators.lookup import Lookup
from fleetlife.operators.scaling import range_struct_sql, get_range_columns
from fleetlife.schema import DATASET_COL


def histogram(df: DataFrame, by: Sequence[str], bins: int | str) -> DataFrame:
    """Compute a histogram of non-null `value`s per group, weighted by `weight` if that column exists.

    `bins` is the number of bins, or the name of the `by` column that holds it.
    """
    non_null = df.filter("value IS NOT NULL")
    extent = expr(f"{_extent_sql('min(value)', 'max(value)')} AS extent")
    extents = Lookup.of(non_null.groupBy(*by).agg(extent), by)
    n_rows = F.sum("weight") if "weight" in df.columns else count("*")
    binned = extents.join(non_null).groupBy(*by, expr(_bin_number_sql("extent", bins)))
    return _fill_empty_bins(extents.table, binned.agg(n_rows.alias("n_rows")), by, bins)


def column_histograms(df: DataFrame, ranges: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of the valid values per dataset and `column_name`.

    `ranges` comes from `scaling.fit_ranges` on the same data and determines which columns to bin.
    """
    columns = get_range_columns(ranges)
    extents_sql = ", ".join(
        _extent_sql(f"{range_struct_sql(c)}.lo", f"{range_struct_sql(c)}.hi")
        for c in columns
    )
    extents = Lookup.of(
        ranges.selectExpr(DATASET_COL, f"array({extents_sql}) AS extents"),
        [DATASET_COL],
    )
    column_name = lit(columns)[col("place")]
    counts = (
        extents.join(df)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(quote_identifier, columns))})) AS (place, value)",
        )
        .filter(is_valid("value"))
        .groupBy(DATASET_COL, "place", expr(_bin_number_sql("extents[place]", bins)))
        .agg(count("*").alias("n_rows"), column_name.alias("column_name"))
    )
    group_extents = (
        extents.table.selectExpr(DATASET_COL, "posexplode(extents) AS (place, extent)")
        .filter("extent.lo IS NOT NULL")
        .withColumn("column_name", column_name)
    )
    return _fill_empty_bins(group_extents, counts, [DATASET_COL, "column_name"], bins)


def _extent_sql(lo: str, hi: str) -> str:
    margin = f"if({lo} = {hi}, 0.5D, 0D)"
    return (
        f"struct({lo} - {margin} AS lo, ({hi} + {margin}) - ({lo} - {margin}) AS width)"
    )


def _bin_number_sql(extent: str, bins: int | str) -> str:
    position = f"try_divide({bins} * (value - {extent}.lo), {extent}.width)"
    return f"int(least({bins} - 1, floor({position}))) AS bin_no"


def _fill_empty_bins(
    group_extents: DataFrame, counts: DataFrame, by: Sequence[str], bins: int | str
) -> DataFrame:
    return (
        group_extents.selectExpr("*", f"explode(sequence(0, {bins} - 1)) AS bin_no")
        .join(counts, [*by, "bin_no"], "left")
        .selectExpr(
            *by,
            "bin_no",
            f"extent.lo + extent.width * bin_no / {bins} AS bin_lo",
            f"extent.lo + extent.width * (bin_no + 1) / {bins} AS bin_hi",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )
