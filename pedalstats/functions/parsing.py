"""Column expressions that type the text of the yearly count files.

Every function here returns a native Spark ``Column``: the parsing runs inside
whole-stage code generation on the executors, never in Python. Bad input never
raises; it becomes NULL (the session may run in ANSI mode, so every cast is a
``try_cast`` behind a pattern guard).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full ISO 8601 date-time: date, 'T' or space, hours and minutes, optional
# seconds and fraction, then an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
# Offset suffix right after the time part.
UTC_OFFSET_PATTERN = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
# A decimal number, optionally in scientific notation ('4.885e+01').
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
# A plain decimal number without exponent ('12', '12.0', '-3').
PLAIN_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)\z"
# 'lat,lon' split at the first comma.
COORDINATE_PAIR_PATTERN = r"^([^,]*),(.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, allow_exponent: bool = True, trim: bool = False) -> Column:
    """Text to double; NULL unless the whole text is a number.

    'nan', 'NA', '', '1d' and other junk give NULL (a bare ``try_cast`` would
    accept 'nan' as NaN and '1d' as a double literal).
    """
    c = _col(c)
    if trim:
        c = F.trim(c)
    pattern = NUMBER_PATTERN if allow_exponent else PLAIN_DECIMAL_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("double"))


def _offset_suffix(c: Column) -> tuple[Column, Column]:
    """For text already known to be ISO: (ends in 'Z', ends in +hh:mm or -hh:mm)."""
    ends_z = F.endswith(c, F.lit("Z"))
    ends_offset = F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == ":")
    return ends_z, ends_offset


def has_utc_offset(c: Column | str) -> Column:
    """True when the text ends in 'Z' or a +hh:mm / -hh:mm offset after the time."""
    c = _col(c)
    return F.coalesce(c.rlike(UTC_OFFSET_PATTERN), F.lit(False))


def _wall_time(c: Column) -> Column:
    """The date-time part without offset as timestamp_ntz; NULL unless a full valid ISO text.

    One regex checks the whole text; the offset is then cut off by position.
    """
    ends_z, ends_offset = _offset_suffix(c)
    n = F.length(c)
    wall_text = (
        F.when(ends_z, c.substr(F.lit(1), n - 1))
        .when(ends_offset, c.substr(F.lit(1), n - 6))
        .otherwise(c)
    )
    return F.when(c.rlike(ISO_DATETIME_PATTERN), wall_text.try_cast("timestamp_ntz"))


def _offset_minutes(c: Column) -> Column:
    """Signed offset in minutes; 0 for 'Z' and for text without offset."""
    _, ends_offset = _offset_suffix(c)
    hours = F.substring(c, -5, 2).try_cast("int")
    minutes = F.substring(c, -2, 2).try_cast("int")
    sign = F.when(F.substring(c, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(ends_offset, sign * (hours * 60 + minutes)).otherwise(F.lit(0))


def parse_ts_utc(c: Column | str) -> Column:
    """ISO text to UTC wall time (timestamp_ntz).

    An offset or 'Z' is applied; text without offset is taken as UTC; anything
    but a full valid ISO date-time is NULL. Independent of the session time zone.
    """
    c = _col(c)
    return _wall_time(c) - F.make_dt_interval(F.lit(0), F.lit(0), _offset_minutes(c))


def to_local_wall_time(utc_ts: Column | str, time_zone: str = "Europe/Paris") -> Column:
    """UTC wall time (timestamp_ntz) to the wall time of ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), _col(utc_ts))


def local_wall_time_rules(naive: Column, time_zone: str = "Europe/Paris") -> Column:
    """A local wall time kept as is, except at the clock changes.

    A time in the hour repeated in autumn is ambiguous and becomes NULL; a
    time in the hour skipped in spring becomes the first valid hour after
    the gap. Valid for one-hour changes on the hour.
    """
    tz = F.lit(time_zone)
    utc = F.lit("UTC")
    as_utc = F.convert_timezone(tz, utc, naive)
    back = F.convert_timezone(utc, tz, as_utc)
    hour_later = F.convert_timezone(utc, tz, as_utc + F.make_dt_interval(F.lit(0), F.lit(1)))
    past_the_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(back), F.extract(F.lit("SECOND"), back))
    return (
        F.when(hour_later == naive, F.lit(None).cast("timestamp_ntz"))
        .when(back != naive, back - past_the_hour)
        .otherwise(naive)
    )


def parse_ts_local(c: Column | str, time_zone: str = "Europe/Paris") -> Column:
    """ISO text to the wall time of ``time_zone`` (timestamp_ntz).

    Text with an offset or 'Z' is converted from that instant. Text without
    offset is already local and kept, except at the clock changes (see
    ``local_wall_time_rules``).
    """
    c = _col(c)
    ends_z, ends_offset = _offset_suffix(c)
    with_offset = to_local_wall_time(parse_ts_utc(c), time_zone)
    return F.when(ends_z | ends_offset, with_offset).otherwise(
        local_wall_time_rules(_wall_time(c), time_zone)
    )


def coordinate_halves(c: Column | str) -> tuple[Column, Column]:
    """The latitude and longitude texts of 'lat,lon', split at the first comma; NULL without comma."""
    c = _col(c)
    comma = F.instr(c, ",")
    lat_text = F.when(comma > 0, F.substring_index(c, ",", 1))
    lon_text = F.when(comma > 0, c.substr(comma + 1, F.length(c)))
    return lat_text, lon_text


def split_coordinates(c: Column | str) -> tuple[Column, Column]:
    """'lat,lon' (decimal or scientific) to two doubles; both NULL if either half is bad."""
    lat_text, lon_text = coordinate_halves(c)
    lat = parse_number(lat_text, allow_exponent=True, trim=True)
    lon = parse_number(lon_text, allow_exponent=True, trim=True)
    return F.when(lon.isNotNull(), lat), F.when(lat.isNotNull(), lon)


def plain_decimal_text(x: Column | str) -> Column:
    """A double as its shortest decimal text without exponent (4.885e+01 gives '48.85')."""
    x = _col(x)
    text = x.cast("string")
    widened = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(text.contains("E"), widened).otherwise(text)


def canonical_pair(lat: Column | str, lon: Column | str) -> Column:
    """'lat,lon' of two parsed halves as plain decimals; NULL if either is NULL."""
    return F.concat(plain_decimal_text(lat), F.lit(","), plain_decimal_text(lon))


def canonical_coordinates(c: Column | str) -> Column:
    """'lat,lon' rewritten as plain decimals; NULL if either half is not a number."""
    lat, lon = split_coordinates(c)
    return canonical_pair(lat, lon)


def extract_number(c: Column | str) -> Column:
    """The first run of digits in a label as an int ('3rd district' gives 3); NULL if none."""
    digits = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def file_year(c: Column | str) -> Column:
    """The four-digit year at the start of a yearly file name."""
    return F.regexp_extract(_col(c), r"^(\d{4})", 1).try_cast("int")
