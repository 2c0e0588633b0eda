"""Codes used in the logs for item types, interaction types and missing values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, when

MISSING = -1

# Names of the `item_type` codes.
ITEM_TYPES = {
    0: "movies",
    1: "movies and clips in series",
    2: "TV movies or shows",
    3: "episodes of TV series",
}
MOVIE = 0

# Names of the `interaction_type` codes.
INTERACTION_TYPES = {0: "views", 1: "details", 2: "ratings", 3: "purchases"}
VIEW = 0
RATING = 2


def is_movie() -> Column:
    """Check whether an event's item is a movie."""
    return col("item_type") == MOVIE


def is_view() -> Column:
    """Check whether an event is a view. Views are treated as clicks."""
    return col("interaction_type") == VIEW


def has_slate_id() -> Column:
    """Check whether an event is attributed to a slate."""
    return col("recommendation_id") != MISSING


def decode(column: str, names: Mapping[int, str]) -> Column:
    """Map codes to their names, returning null for unknown codes."""
    return coalesce(*(when(col(column) == code, name) for code, name in names.items()))


def is_present(column: str) -> Column:
    """Check whether a numeric column has a value other than -1, null or NaN."""
    value = col(column)
    return value.isNotNull() & (value != MISSING) & ~isnan(value)


def fill_missing(column: str) -> Column:
    """Replace null and NaN with -1 in a numeric column."""
    return when(is_present(column), col(column)).otherwise(MISSING)


def click_label(item_col: str, clicked_col: str) -> Column:
    """Return 1 if the shown item is the clicked item and 0 otherwise, including for nulls."""
    return when(col(item_col) == col(clicked_col), 1).otherwise(0)
