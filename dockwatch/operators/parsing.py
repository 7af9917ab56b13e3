"""Parse raw feed lines into readings. Every function works on batch and streaming DataFrames.

The feed has no quoting and its empty fields are empty strings. Spark's CSV reader honours quotes
and turns empty fields into nulls, so lines are read as text and split here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.fields import (
    FIELDS,
    IN_SERVICE,
    SEPARATOR,
    parse_count,
    parse_degrees,
    parse_time,
)

_NO_BIKES = "0"


def _evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row.

    Catalyst inlines a projected expression into every filter that uses it, but does not push
    filters through a generator. Exploding a one-element array stays within whole-stage codegen.
    """
    return F.explode(F.array(expr))


def _raise_parse_error(lines: DataFrame, message: str) -> Column:
    source_cols = ["file_name"] if "file_name" in lines.columns else []
    return F.raise_error(F.concat_ws(": ", *source_cols, F.lit(message), "line"))


def split_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``field_count`` and the seven string fields, which are null if the count is not seven.

    With ``strict``, a line with the wrong field count fails the job instead.
    """
    parts = F.col("_parts")
    is_well_formed = F.size(parts) == len(FIELDS)
    fallback = (
        _raise_parse_error(lines, "expected seven fields") if strict else F.lit(None)
    )
    fields = {
        name: F.when(is_well_formed, F.get(parts, index)).otherwise(fallback)
        for index, name in enumerate(FIELDS)
    }
    return (
        lines.withColumn("_parts", _evaluate_once(F.split("line", SEPARATOR, -1)))
        .withColumns({"field_count": F.size(parts), **fields})
        .drop("_parts")
    )


def parse_lines(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Add the seven fields as raw strings. Drop malformed lines, or fail on them if ``strict``."""
    return (
        split_lines(lines, strict=strict)
        .filter(F.col("status").isNotNull())
        .drop("field_count")
    )


def parse_runout_lines(
    lines: DataFrame, station: str | None = None, *, strict: bool = True
) -> DataFrame:
    """Return parsed lines whose status and bikes are exactly ``0``, optionally for one station."""
    if not strict:
        # Prefilter with byte comparisons to discard most lines before splitting them.
        prefix_fields = (
            [IN_SERVICE, ""] if station is None else [IN_SERVICE, station, ""]
        )
        lines = lines.filter(
            F.col("line").startswith(SEPARATOR.join(prefix_fields))
            & F.col("line").contains(f"{SEPARATOR}{_NO_BIKES}{SEPARATOR}")
        )
    runouts = parse_lines(lines, strict=strict).filter(
        (F.col("status") == IN_SERVICE) & (F.col("bikes") == _NO_BIKES)
    )
    return runouts if station is None else runouts.filter(F.col("station") == station)


def is_runout_line() -> Column:
    """Check whether a raw line is a run-out. Assumes the line has seven fields."""
    bikes = F.substring_index(F.substring_index("line", SEPARATOR, -2), SEPARATOR, 1)
    return F.col("line").startswith(IN_SERVICE + SEPARATOR) & (bikes == _NO_BIKES)


def with_parsed_timestamp(parsed: DataFrame) -> DataFrame:
    """Parse ``observed_at`` from a string into a timestamp. Invalid values become null."""
    return parsed.withColumn(
        "observed_at", _evaluate_once(parse_time(F.col("observed_at")))
    )


def parse_timestamped_runouts(
    lines: DataFrame, station: str | None = None, *, strict: bool = True
) -> DataFrame:
    """Return run-out lines with ``observed_at`` parsed as a timestamp.

    A line with an invalid timestamp fails the job if ``strict`` and is dropped otherwise. Only the
    selected run-outs are validated, so invalid timestamps elsewhere in the feed are ignored.
    """
    is_valid = F.col("observed_at").isNotNull()
    if strict:
        is_valid = F.when(is_valid, True).otherwise(
            _raise_parse_error(lines, "bad time")
        )
    return with_parsed_timestamp(
        parse_runout_lines(lines, station, strict=strict)
    ).filter(is_valid)


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse the fields into typed columns and add a rejection ``reason``, null for valid lines."""
    reason = (
        F.when(F.col("field_count") != len(FIELDS), "field_count")
        .when(F.col("station") == "", "no_station")
        .when(F.col("observed_at").isNull(), "bad_time")
        .when(F.col("bikes").isNull(), "bad_bikes")
    )
    optional_fields = {
        "longitude": parse_degrees(F.col("longitude")),
        "latitude": parse_degrees(F.col("latitude")),
        "docks": parse_count(F.col("docks")),
    }
    return (
        with_parsed_timestamp(split_lines(lines))
        .withColumn("bikes", _evaluate_once(parse_count(F.col("bikes"))))
        .withColumns({**optional_fields, "reason": reason})
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with typed fields."""
    return (
        check_lines(lines)
        .filter(F.col("reason").isNull())
        .drop("field_count", "reason")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines in their raw form, with ``field_count`` and ``reason``."""
    rejected = check_lines(lines).filter(F.col("reason").isNotNull())
    return rejected.select(*lines.columns, "field_count", "reason")
