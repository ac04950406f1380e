"""Column expressions for grouping and sort keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    date_from_unix_date,
    expr,
    floor,
    lit,
    md5,
    substring,
    unix_seconds,
)

from fleetlife.functions.readings import finite_or_null


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return the hex MD5 of 'seed:value:...', a pseudorandom sort key independent of partitioning."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(c).cast("string") for c in columns))
    )


def hash_to_fraction(digest: Column) -> Column:
    """Map a hex digest to a fraction in [0, 1). The mapping is monotonically non-decreasing."""
    return conv(substring(digest, 1, 13), 16, 10).cast("long") / float(16**13)


def operating_condition(setting_col: str) -> Column:
    """Round a setting half up to the nearest integer, or return null if it is invalid."""
    return floor(expr(finite_or_null(setting_col)) + 0.5)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))
