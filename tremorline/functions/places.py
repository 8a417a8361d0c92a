"""Reading place texts such as "12 km NNE of Town, Area"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    btrim,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split_part,
    substr,
    substring_index,
    upper,
    when,
)

from tremorline.functions.numbers import to_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# The separator between a place's offset and its name, and the default region when no separator is found.
OF_SEPARATOR = " of "
UNKNOWN = "Unknown"

# The sixteen compass points, clockwise from north.
COMPASS_POINTS = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()

_OFFSET_PATTERN = (
    rf"(?i)\A[0-9]{{1,5}} ?km (?:{'|'.join(COMPASS_POINTS)}){OF_SEPARATOR}"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def _choose_by_separator(
    place: Column, when_of: Column, when_comma: Column, default: Column
) -> Column:
    return (
        when(place.contains(OF_SEPARATOR), when_of)
        .when(place.contains(","), when_comma)
        .otherwise(default)
    )


def separator_type(place: Column | str) -> Column:
    """Return the separator type: 'of', 'comma' or 'none', in that order of precedence."""
    return _choose_by_separator(to_column(place), lit("of"), lit("comma"), lit("none"))


def stage_region(place: Column | str) -> Column:
    """Return the text before the first " of ", else the text after the last comma, else 'Unknown'.

    For most place strings this is the distance and bearing; use `extract_area` for the actual area.
    """
    return _choose_by_separator(
        to_column(place),
        strip_whitespace(substring_index(place, OF_SEPARATOR, 1)),
        strip_whitespace(substring_index(place, ",", -1)),
        lit(UNKNOWN),
    )


def stage_place(place: Column | str) -> Column:
    """Return the segment after the first " of ", else before the first comma, else the input unchanged."""
    after_offset = substr(place, instr(place, OF_SEPARATOR) + len(OF_SEPARATOR))
    return _choose_by_separator(
        to_column(place),
        strip_whitespace(substring_index(after_offset, OF_SEPARATOR, 1)),
        strip_whitespace(substring_index(place, ",", 1)),
        to_column(place),
    )


def extract_area(place: Column | str) -> Column:
    """Return the stripped text after the last comma, or null if there is no comma."""
    return when(
        to_column(place).contains(","),
        strip_whitespace(substring_index(place, ",", -1)),
    )


def parse_place(place: Column | str) -> list[Column]:
    """Parse a place into `distance_km`, `bearing_degrees`, `locality` and `area`, each null if missing."""
    text = strip_whitespace(place)
    offset = upper(regexp_extract(text, _OFFSET_PATTERN, 0))
    compass_point = split_part(offset, lit(" "), lit(-3))
    compass_index = array_position(lit(COMPASS_POINTS), compass_point)
    remainder = substr(text, length(offset) + 1)
    locality = regexp_replace(remainder, r",[^,]*+\z", "")
    return [
        substring_index(offset, "KM", 1).try_cast("int").alias("distance_km"),
        when(compass_index > 0, (compass_index - 1) * 22.5).alias("bearing_degrees"),
        nullif(strip_whitespace(locality), lit("")).alias("locality"),
        nullif(extract_area(remainder), lit("")).alias("area"),
    ]


def escape_html(text: Column | str) -> Column:
    """Escape feed text for use as HTML element content."""
    escaped = to_column(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
