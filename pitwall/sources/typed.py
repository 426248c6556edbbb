"""Typed copies of the raw race tables.

The raw tables keep text as loaded: ``\\N`` for missing values and numbers
and dates as text. These transforms bind columns by name, turn exact ``\\N``
text into null and parse numbers and dates leniently (bad text gives null,
never an error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import CATEGORICAL_FEATURES, FEATURE_COLUMNS, LABEL
from pitwall.functions.parsing import (
    DECIMAL_PATTERN,
    null_token,
    parse_double,
    parse_iso_date,
    parse_long,
    parse_ymd_date,
    trimmed,
)
from pitwall.sources.tables import DRIVER_COLUMNS, RACE_COLUMNS, RESULT_COLUMNS, require_columns

# Results text columns parsed as whole numbers, and as decimals.
RESULT_LONG_TEXT = ("number", "position", "milliseconds", "fastestLap", "rank")
RESULT_DOUBLE_TEXT = ("fastestLapSpeed",)


# Columns of the raw race tables that are no text.
RAW_TYPES = {
    **dict.fromkeys(("resultId", "raceId", "driverId", "constructorId", "circuitId", "series_id", "statusId"), "long"),
    **dict.fromkeys(("year", "round", "grid", "positionOrder", "laps"), "long"),
    "points": "double",
    "loaded_at": "timestamp_ntz",
}


def typed_raw(cells: DataFrame) -> DataFrame:
    """A raw race table whose cells were read as text, such as from CSV, with its own types again."""
    return cells.select(*[F.col(c).try_cast(RAW_TYPES[c]).alias(c) if c in RAW_TYPES else c for c in cells.columns])


def _typed(df: DataFrame, columns, convert) -> DataFrame:
    out = []
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema)
    for c in columns:
        v = null_token(c) if types[c] == "string" else F.col(c)
        out.append(convert.get(c, lambda x: x)(v).alias(c))
    return df.select(*out)


def typed_results(results: DataFrame) -> DataFrame:
    """Every results row, repeats and versions kept, with numeric text parsed."""
    convert = {c: parse_long for c in RESULT_LONG_TEXT}
    convert.update({c: (lambda x: parse_double(x, DECIMAL_PATTERN)) for c in RESULT_DOUBLE_TEXT})
    return _typed(results, RESULT_COLUMNS, convert)


def typed_drivers(drivers: DataFrame) -> DataFrame:
    """Drivers with the car number as long (digits only) and the birth date parsed."""

    def digits(c):
        t = trimmed(c)
        return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))

    return _typed(drivers, DRIVER_COLUMNS, {"number": digits, "dob": parse_ymd_date})


def typed_features(cells: DataFrame) -> DataFrame:
    """Labelled feature rows from text cells, such as those of a CSV file.

    Numbers become whole numbers, null where a cell is no decimal number. Rows keep
    their ``resultId``, or are numbered where the file has none; other columns are
    left out. A file without one of the feature columns or the label is refused.
    """
    require_columns(cells, FEATURE_COLUMNS, "the feature file")
    key = parse_long("resultId") if "resultId" in cells.columns else F.monotonically_increasing_id()
    text = CATEGORICAL_FEATURES[2:]
    values = [F.col(c) if c in text else parse_double(c).cast("int" if c == LABEL else "long").alias(c) for c in FEATURE_COLUMNS]
    return cells.select(key.alias("resultId"), *values)


def typed_races(races: DataFrame) -> DataFrame:
    """Races with the date parsed (strict ``yyyy-MM-dd``); time stays text."""
    return _typed(races, RACE_COLUMNS, {"date": parse_iso_date})
