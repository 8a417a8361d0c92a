"""Read and parse the feed's GeoJSON documents and individual features."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tremorline.functions.times import from_instant
from tremorline.schemas import BOOLEAN, FEATURE_SCHEMA, TEXT, make_schema

HTTP_OK = 200

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def with_features(
    responses: DataFrame, feature_schema: StructType = FEATURE_SCHEMA
) -> DataFrame:
    """Parse each response body once, adding the `features` and `refusal` columns.

    `refusal` holds the rejection reason: 'http_error', 'unreadable' if the body is not a single
    well-formed JSON object with the expected GeoJSON structure, or null for a valid response.

    Spark's parser ignores trailing content after the first JSON value. To detect it, the body
    is wrapped in an array followed by a sentinel object, and is valid only if the sentinel is
    parsed too. The sentinel's field name is random, so a body cannot spoof it.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    doc_schema = make_schema(features=ArrayType(feature_schema), **{sentinel: BOOLEAN})
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    wrapped = concat(lit('{"parts":['), col("body"), lit(f',{{"{sentinel}":true}}]}}'))
    parsed = from_json(
        when(is_http_ok, wrapped),
        make_schema(parts=ArrayType(doc_schema), fault=TEXT),
        _STRICT_JSON,
    )
    body = get("parts", 0)
    trailer = get("parts", 1)
    is_fully_parsed = col("fault").isNull() & (size("parts") == 2) & trailer[sentinel]
    is_valid = coalesce(is_fully_parsed & body.isNotNull(), lit(False))
    # Use a generator so Spark does not repeat the parse in every downstream filter.
    return responses.select("*", inline(array(parsed))).select(
        *responses.columns,
        when(is_valid, body["features"]).alias("features"),
        when(~is_http_ok, "http_error").when(~is_valid, "unreadable").alias("refusal"),
    )


def parse_integer(value: Column) -> Column:
    """Cast a JSON value to long, accepting decimal and scientific notation; null if invalid."""
    return coalesce(value.try_cast("long"), value.try_cast("double").try_cast("long"))


def report_columns(properties: Column, geometry: Column) -> list[Column]:
    """Extract a feature's `time`, `place`, `magnitude`, `longitude`, `latitude` and `depth`."""
    return [
        parse_integer(properties["time"]).alias("time"),
        properties["place"].alias("place"),
        properties["mag"].try_cast("double").alias("magnitude"),
        *position_columns(geometry, absent=0.0),
    ]


def position_columns(geometry: Column, absent: float | None) -> list[Column]:
    """Extract the three coordinates. Missing elements default to `absent`; nulls stay null."""
    coordinates = geometry["coordinates"].try_cast("array<double>")
    return [
        when(size(coordinates) > index, get(coordinates, index))
        .otherwise(absent)
        .alias(name)
        for index, name in enumerate(("longitude", "latitude", "depth"))
    ]


def is_deleted(status: Column) -> Column:
    return status.eqNullSafe("deleted")


def network(properties: Column) -> Column:
    """Return the network that reported a feature, defaulting to 'unknown'."""
    return coalesce(properties["net"], lit("unknown"))


def read_documents(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """Read downloaded GeoJSON files as the feed responses of one run, one page per file."""
    page_id = xxhash64("path")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            page_id.alias("response_id"),
            lit(run_date).alias("run_date"),
            page_id.alias("page_id"),
            from_instant("modificationTime").alias("fetched_at"),
            lit(HTTP_OK).alias("http_status"),
            col("content").cast("string").alias("body"),
        )
    )
