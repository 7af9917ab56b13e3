"""The text format of the feed: ``status;station;longitude;latitude;time;bikes;docks``.

Each parser gives null for text that is not exactly in the expected form. Nothing is trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
FIELDS = ("status", "station", "longitude", "latitude", "observed_at", "bikes", "docks")
IN_SERVICE = "0"

_YEAR = r"((?!0000)\d{4})"
_TIME = rf"(\d\d?)-(\d\d?)-{_YEAR} +(\d\d?:\d\d?:\d\d?)"
_DAILY_FILE = rf"readings_{_YEAR}(\d\d)(\d\d)\.csv"


def _regex_rewrite(text: Column, pattern: str, template: str) -> Column:
    """Substitute capture groups into ``template``. Groups are empty unless the full text matches."""
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", template)


def parse_time(text: Column) -> Column:
    """A day-first time such as ``01-05-2017 06:05:00`` or ``1-5-2017 6:5:0``."""
    return _regex_rewrite(text, _TIME, "$3-$2-$1 $4").try_cast("timestamp_ntz")


def parse_count(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int"))


def parse_degrees(text: Column) -> Column:
    """Parse a coordinate in plain decimal notation, such as ``-31.39``."""
    return F.when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))


def parse_daily_file_date(file_name: Column) -> Column:
    """Extract the date from a file name of the form ``readings_YYYYMMDD.csv``."""
    return _regex_rewrite(file_name, _DAILY_FILE, "$1-$2-$3").try_cast("date")
