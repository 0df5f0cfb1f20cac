"""Validate landed pages from the paginated master data API and extract their records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrays_zip,
    coalesce,
    col,
    dense_rank,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    json_object_keys,
    map_keys,
    map_values,
    min_by,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from flightlake.functions.json_values import VariantPath
from flightlake.functions.urls import advance_offset, next_link, extract_url_offset
from flightlake.operators.sizes import hint_hash_join
from flightlake.operators.skew import join_aggregate
from flightlake.operators.staging import (
    evaluate_once,
    materialize,
    materialize_distinct,
)
from flightlake.sources.responses import (
    BEYOND_LIMITS,
    DOCUMENT,
    NOT_FOUND,
    OK,
    TOO_MANY_REQUESTS,
    parse_failure_reason,
    with_document,
)

# The collector's pagination settings: records per request and maximum retries for a throttled request.
PAGE_SIZE = 100
MAX_RETRIES = 3

RUN_KEY = ("run_id", "endpoint")
REQUEST_ORDER = ("seq", "response_id")
ARRIVAL_ORDER = ("run_id", *REQUEST_ORDER, "pos")

RECORD = VariantPath("record")

# Response outcomes that lose a page of data without ending the run.
DATA_LOSS_OUTCOMES = ("skipped", BEYOND_LIMITS)


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint's record path and code field, and whether its records have localized names."""

    name: str
    record_path: str
    code_field: str
    translated: bool

    @property
    def listing(self) -> VariantPath:
        return DOCUMENT[self.record_path]

    @property
    def listing_text(self) -> Column:
        return get_json_object("body", f"$.{self.record_path}")

    @property
    def links(self) -> VariantPath:
        return DOCUMENT[self.record_path.partition(".")[0]]["Meta.Link"]

    def cast_text(self, spark_type: str) -> Column:
        return (
            self.listing_text
            if spark_type == "string"
            else from_json(self.listing_text, spark_type)
        )


# The five master data endpoints, with the field names that the API uses.
COUNTRY_PAGES = Endpoint(
    "countries", "CountryResource.Countries.Country", "CountryCode", True
)
CITY_PAGES = Endpoint("cities", "CityResource.Cities.City", "CityCode", True)
AIRPORT_PAGES = Endpoint(
    "airports", "AirportResource.Airports.Airport", "AirportCode", True
)
AIRLINE_PAGES = Endpoint(
    "airlines", "AirlineResource.Airlines.Airline", "AirlineID", False
)
AIRCRAFT_PAGES = Endpoint(
    "aircraft",
    "AircraftResource.AircraftSummaries.AircraftSummary",
    "AircraftCode",
    False,
)
ENDPOINTS = (COUNTRY_PAGES, CITY_PAGES, AIRPORT_PAGES, AIRLINE_PAGES, AIRCRAFT_PAGES)


def localized_name(name: VariantPath, is_translated: Column) -> Column:
    """Return the name from a single object in any language, or from the first English entry of an array.

    If ``is_translated`` is false, an array is unexpected and yields null.
    """
    entries = name.cast("array<struct<`@LanguageCode`:string,`$`:variant>>")
    english_entry = get(
        F.filter(entries, lambda entry: entry["@LanguageCode"].rlike(r"(?i)^en\z")), 0
    )
    return coalesce(
        name["$"].as_code(),
        when(is_translated, VariantPath(english_entry["$"]).as_code()),
    )


def audit_pages(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    page_size: int = PAGE_SIZE,
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Classify each response in the context of its run, returning one row per response.

    While the run continues, ``outcome`` is ``page`` (records and a next link), ``retry`` (throttled, within the retry
    limit) or ``skipped`` (not found). The run ends at ``last`` (records without a next link), ``empty`` or ``failed``,
    and later responses are ``ignored``. Only ``page`` and ``last`` are ``accepted`` and have a nonzero ``records``
    count. ``lone_link`` flags links sent as a single object, which may have ended the run prematurely. A page marked
    ``beyond_parser_limits`` yields no records but does not end the run.
    """
    pages = materialize(_classify_pages(responses, endpoints).distinct())
    status = col("status")
    position = struct(*REQUEST_ORDER)
    outcome = (
        when(position > col("run_end"), "ignored")
        .when((status == TOO_MANY_REQUESTS) & (position == col("run_end")), "failed")
        .otherwise(col("outcome"))
    )
    is_accepted = col("outcome").isin("page", "last")
    next_url = when(col("outcome") == "page", col("next_link")).when(
        col("outcome") == "skipped", advance_offset("url", page_size)
    )
    return (
        join_aggregate(pages, summarise_runs(pages, max_retries), RUN_KEY, "left")
        .withColumn("outcome", outcome)
        .select(
            *RUN_KEY,
            *REQUEST_ORDER,
            "outcome",
            is_accepted.alias("accepted"),
            extract_url_offset("url").alias("page_offset"),
            next_url.alias("next_url"),
            when(is_accepted, col("records"))
            .otherwise(0)
            .cast("bigint")
            .alias("records"),
            "lone_link",
        )
    )


def explode_page_records(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    as_text: bool = False,
) -> DataFrame:
    """Explode accepted pages into one row per ``record``, with its arrival order, ``code`` and ``name``.

    ``record`` is a variant or, with ``as_text``, a JSON string extracted from the body with key order preserved.
    """
    pages = materialize_distinct(
        parse_pages(responses, endpoints, as_text), "response_id"
    )
    records = extract_accepted_records(
        pages, materialize(summarise_runs(pages)), endpoints
    )
    if as_text:
        records = records.withColumn(
            "record", when(RECORD.is_object(), col("text")).otherwise(to_json("record"))
        )
    return records.drop("text")


def parse_pages(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = ENDPOINTS,
    as_text: bool = False,
) -> DataFrame:
    """Classify each response independently of its run and parse its records into ``entries``."""
    records = _case_by_endpoint(
        endpoints,
        lambda endpoint: _extract_records(endpoint, endpoint.listing.cast, "variant"),
    )
    texts = array().cast("array<string>")
    if as_text:
        texts = _case_by_endpoint(
            endpoints,
            lambda endpoint: _extract_records(endpoint, endpoint.cast_text, "string"),
        )
    return _classify_pages(
        responses,
        endpoints,
        entries=arrays_zip(records.alias("record"), texts.alias("text")),
    )


def summarise_runs(pages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return one row per finished run, with the request order of its terminal response as ``run_end``.

    ``completed_at`` is the fetch time of the last page. It is set only if that page is not flagged ``lone_link`` and
    no earlier page was lost.
    """
    pages = pages.select(
        *RUN_KEY, *REQUEST_ORDER, "url", "status", "outcome", "lone_link", "fetched_at"
    )
    # The rank limit is pushed down, so each task shuffles only a URL's first few attempts. Duplicates share a rank.
    attempt = dense_rank().over(
        Window.partitionBy(*RUN_KEY, "url").orderBy(*REQUEST_ORDER)
    )
    exhausted_retries = (
        pages.filter(col("status") == TOO_MANY_REQUESTS)
        .withColumn("attempt", attempt)
        .filter(col("attempt") == max_retries + 1)
        .drop("attempt")
    )
    outcome = col("outcome")
    position = struct(*REQUEST_ORDER)
    end_pos = when(~outcome.isin(*DATA_LOSS_OUTCOMES), position)
    loss_pos = when(outcome.isin(*DATA_LOSS_OUTCOMES), position)
    finished_at = min_by(
        when((outcome == "last") & ~col("lone_link"), col("fetched_at")), end_pos
    )
    completed_at = when(
        isnull(F.min(loss_pos)) | (F.min(loss_pos) > F.min(end_pos)), finished_at
    )
    return (
        pages.filter(outcome.isin("last", "empty", "failed", *DATA_LOSS_OUTCOMES))
        .unionByName(exhausted_retries)
        .groupBy(*RUN_KEY)
        .agg(F.min(end_pos).alias("run_end"), completed_at.alias("completed_at"))
        .filter(isnotnull("run_end"))
    )


def extract_accepted_records(
    pages: DataFrame, runs: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS
) -> DataFrame:
    """Extract records from deduplicated, parsed pages up to the end of each run, adding ``code`` and ``name``."""
    records = (
        pages.filter(col("status") == OK)
        .join(hint_hash_join(runs), list(RUN_KEY), "left")
        .filter(isnull("run_end") | (struct(*REQUEST_ORDER) <= col("run_end")))
        .select(
            *RUN_KEY,
            *REQUEST_ORDER,
            "fetched_at",
            posexplode("entries").alias("pos", "entry"),
        )
        .select(*RUN_KEY, *REQUEST_ORDER, "fetched_at", "pos", "entry.*")
    )
    is_translated = col("endpoint").isin(
        [endpoint.name for endpoint in endpoints if endpoint.translated]
    )
    return evaluate_once(
        records,
        code=_case_by_endpoint(
            endpoints, lambda endpoint: RECORD[endpoint.code_field].as_code()
        ),
        name=localized_name(RECORD["Names.Name"], is_translated),
    )


def filter_by_endpoints(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    return responses.filter(
        col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )


def _case_by_endpoint(
    endpoints: Sequence[Endpoint], build_expr: Callable[[Endpoint], Column]
) -> Column:
    return coalesce(
        *(
            when(col("endpoint") == endpoint.name, build_expr(endpoint))
            for endpoint in endpoints
        )
    )


def _extract_records(
    endpoint: Endpoint, cast: Callable[[str], Column], record_type: str
) -> Column:
    """Return a page's records as an array, whether sent as an array, an object of objects or a single record."""

    def get_values_in_source_order(record_map: Column) -> Column:
        # Variants sort their keys, so recover the original order from the JSON text.
        keys = array_intersect(
            json_object_keys(endpoint.listing_text), map_keys(record_map)
        )
        return transform(keys, lambda key: record_map[key])

    object_values = get(
        transform(
            array(cast(f"map<string,{record_type}>")), get_values_in_source_order
        ),
        0,
    )
    return (
        when(~endpoint.listing.is_object(), cast(f"array<{record_type}>"))
        .when(forall(_member_objects(endpoint.listing), isnotnull), object_values)
        .otherwise(array(cast(record_type)))
    )


def _record_count(endpoint: Endpoint) -> Column:
    """Count the records that :func:`_extract_records` would return, without copying them."""
    listing = endpoint.listing
    return (
        when(~listing.is_object(), array_size(listing.cast("array<struct<>>")))
        .when(
            forall(_member_objects(listing), isnotnull),
            array_size(_member_objects(listing)),
        )
        .otherwise(1)
    )


def _member_objects(listing: VariantPath) -> Column:
    """Return one array element per JSON object member, null where the member's value is not an object."""
    return map_values(listing.cast("map<string,struct<>>"))


def _classify_pages(
    responses: DataFrame, endpoints: Sequence[Endpoint], **extra_cols: Column
) -> DataFrame:
    """Classify each response independently of its run, replacing its body with page metadata and ``extra_cols``."""
    pages = evaluate_once(
        with_document(filter_by_endpoints(responses, endpoints)),
        records=_case_by_endpoint(endpoints, _record_count),
        links=_case_by_endpoint(
            endpoints, lambda endpoint: endpoint.links.cast("variant")
        ),
    )
    status = col("status")
    has_records = col("records") > 0
    outcome = (
        when(status == TOO_MANY_REQUESTS, "retry")
        .when(status == NOT_FOUND, "skipped")
        .when((status == OK) & has_records & isnotnull("next_link"), "page")
        .when((status == OK) & has_records, "last")
        .when((status == OK) & (parse_failure_reason() == BEYOND_LIMITS), BEYOND_LIMITS)
        .when(status == OK, "empty")
        .otherwise("failed")
    )
    with_links = evaluate_once(
        pages,
        next_link=next_link(VariantPath("links")),
        lone_link=VariantPath("links").is_object(),
    )
    columns = [
        *RUN_KEY,
        *REQUEST_ORDER,
        "url",
        "status",
        "fetched_at",
        "records",
        "next_link",
        "lone_link",
    ]
    return with_links.withColumns({"outcome": outcome, **extra_cols}).select(
        *columns, "outcome", *extra_cols
    )
