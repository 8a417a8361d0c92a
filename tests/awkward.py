"""Small synthetic test datasets covering ties, boundary values and malformed input."""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, datetime

from tests.support import to_millis

EPOCH = datetime(1970, 1, 1)

PLACE_SAMPLES = [
    "12 km NNE of Town, Area",
    "3 km NW of Vents, Area",
    "4km wnw OF Town, AREA",
    "9 km SW of Isle of Orr, QZ",
    "123456 km N of Far, QZ",
    "5 km NNN of Nowhere",
    "7 km E of , ",
    "south of the Islands",
    "a of of b",
    " of ",
    "Town, County , QZ ",
    "\t2 km S of\N{NO-BREAK SPACE}Pad, Area\N{IDEOGRAPHIC SPACE}",
    "\N{NO-BREAK SPACE}2 km S of Pad,\N{NEXT LINE}Area\N{THIN SPACE}",
    "Se\N{COMBINING ACUTE ACCENT}vre, \N{VOLCANO}",
    "Sévre, \N{FULLWIDTH TILDE}",
    '1 km N of "Quoted" <b> & \\, back\\',
    "line\nbreak, carriage\rreturn\r\n",
    " padded ",
    "a,",
    ",",
    "#hash",
    '"null\0 and \uffff", Area',
    "NA",
    "NaN",
    "",
    None,
    "1 km N of " + "\N{VOLCANO}" * 255,
    "1 km N of " + "x" * 256,
    "y" * 256 + ", Area",
]

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

MAGNITUDES = [
    -0.85,
    0.0,
    0.25,
    1.0,
    1.05,
    1.99,
    2.0,
    3.3,
    3.99,
    4.0,
    4.4,
    5.0,
    5.5,
    6.5,
]

DEPTHS = [-10.0, -0.5, 0.0, 7.25, 10.0, 800.0]

# Spatial hotspots, including both poles and both sides of the antimeridian.
COORDINATES = [
    (31.6, -47.4),
    (31.6, -47.4),
    (-19.0, 180.0),
    (-19.0, -180.0),
    (90.0, 0.0),
    (-89.9, 60.0),
]

EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (81.0, -92.0),
    (-120.0, 30.0),
    (10.0, 312.0),
    (None, 5.0),
]

# Reload window boundaries, and the hour skipped by daylight saving time in North America.
BOUNDARY_TIMES = [
    to_millis(day) + offset
    for day in (
        "2024-02-24",
        "2024-02-27",
        "2024-03-11",
        "2024-03-14",
        "2024-03-10T02:30",
    )
    for offset in (-1, 0, 999, 1000)
]

EDGE_CASE_TIMES = [None, 0, -1, 1709200000, 1709200000120000, 2**63 - 1, -(2**63)] + [
    to_millis(day) + offset
    for day in ("1900-01-01", "2100-01-01")
    for offset in (-1, 0)
]

SNAPSHOT_NAMES = [
    f"earthquake_data_2024_03_{day:02}.csv" for day in (1, 2, 5, 10, 12, 13)
]

EDGE_CASE_FILE_NAMES = [
    None,
    "",
    "earthquake_data_2024_02_30.csv",
    "earthquake_data_2024_3_1.csv",
    "earthquake_data_a b/c=%20*.csv",
    "Earthquake_Data_2024_03_09.Csv",
    "__HIVE_DEFAULT_PARTITION__",
    "n" * 300,
]

MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    "<html>down</html>",
    '{"features":[{"properties":{"time":1',
    '{"features":[]} trailing',
    '{"features":[]}{"features":[]}',
    '{"features":[]},{"features":[]}',
    '{"features":[]},{"end_of_body":true}]}',
    "{'features':[]}",
    '[{"features":[{}]}]',
]

FEATURELESS_BODIES = [
    "{}",
    ' {"features":null}\n',
    '{"features":[]}',
    '{"Features":[{}]}',
]

MALFORMED_LINES = [
    "1709200000120",
    '1709200000120,"open quote,1,2,3,4,f',
    "1709200000120,p,1,2,3,4,f,extra",
    "1709200000120.5,p,1,2,3,4,f",
    " 1709200000120,p,1,2,3,4,f",
    "1e12,p,M2,2,3,4,f",
    "1709200000120,p,NaN,2,3,4,f",
    "1709200000120,p,1,2d,3,4,f",
    '1709200000120,p,1,2,3,"7,5",f',
    " ",
]
