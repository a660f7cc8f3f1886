"""Project wide readings to the columns a job needs and fill missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spindlecast.schema import DRIVE, DRIVE_DAY_KEY, Features, feature_columns


def select_features(readings: DataFrame, features: Features) -> DataFrame:
    """Select the date, drive key, failure flag and ``features``, given by name or number."""
    required_cols = ["reading_date", *DRIVE, "failure", *feature_columns(features)]
    missing_cols = [
        column for column in required_cols if column not in readings.columns
    ]
    if missing_cols:
        raise ValueError(f"the readings have no column {', '.join(missing_cols)}")
    return readings.select(*required_cols)


def fill_missing(readings: DataFrame) -> DataFrame:
    """Replace nulls with 0 in all columns except the drive key and date.

    Non-numeric columns are first cast to double, as schema inference types empty ones as strings.
    """
    value_fields = [
        field for field in readings.schema if field.name not in DRIVE_DAY_KEY
    ]
    casts = {
        field.name: F.col(field.name).cast("double")
        for field in value_fields
        if not isinstance(field.dataType, NumericType)
    }
    return readings.withColumns(casts).fillna(0, [field.name for field in value_fields])


def build_feature_table(readings: DataFrame, features: Features = ()) -> DataFrame:
    """Return all readings with the selected features, filling missing numeric values with 0."""
    return fill_missing(select_features(readings, features))


def build_dated_feature_table(
    readings: DataFrame, features: Features = ()
) -> DataFrame:
    """Like :func:`build_feature_table`, but drop readings with a null ``reading_date``."""
    return build_feature_table(readings, features).filter(
        F.col("reading_date").isNotNull()
    )
