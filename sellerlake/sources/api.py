"""Raw marketplace API responses turned into bronze records.

Each stored response has a JSON ``body`` of ``{error, message, request_id,
response}``. A non-empty ``error`` marks a failed call that carries no data.
The ``response`` of a good call is shaped differently by endpoint and version:
a list of records, an object whose first list-valued field (in document order)
holds them, or, for keyword suggestions, a lone record object.

Objects are parsed into ``map<string, variant>`` rather than a VARIANT because
a map keeps the fields in document order, which decides which list field
holds the records; values stay VARIANT so numbers keep their exact text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.functions.dates import date_literal

CAMPAIGN_DAILY_ENDPOINT = "ads/get_product_campaign_daily_performance"
KEYWORD_ENDPOINT = "ads/get_recommended_keyword_list"

# Error codes the API returns when a caller exceeds its rate limit; such a
# call can simply be retried later.
RATE_LIMIT_CODES = ("error_rate_limit", "ads.rate_limit.exceed_api")

OBJECT = "map<string,variant>"


def error_code(body: Column) -> Column:
    """The ``error`` field of a response body as text (NULL when absent or JSON null)."""
    return F.get_json_object(body, "$.error")


def succeeded(body: Column) -> Column:
    """True when the call returned no error (missing, null or empty ``error``)."""
    err = error_code(body)
    return err.isNull() | (err == "")


def api_error_split(responses: DataFrame) -> DataFrame:
    """Failed calls counted per endpoint and error code, with rate limits marked retryable."""
    failed = responses.select("endpoint", "response_id", error_code(F.col("body")).alias("error")).filter(
        F.col("error").isNotNull() & (F.col("error") != "")
    )
    return failed.groupBy("endpoint", "error").agg(
        F.count(F.lit(1)).alias("failures"), F.min("response_id").alias("first_response_id")
    ).select(
        "endpoint", "error", "failures",
        F.col("error").isin(*RATE_LIMIT_CODES).alias("retryable"),
        "first_response_id",
    )


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def response_records(body: Column, lone_object: bool) -> Column:
    """``array<variant>`` of the records of a response (NULL or empty when none).

    A list response is the records. An object response gives the first of its
    fields, in document order, that is a list, even an empty one; failing
    that, with ``lone_object`` a non-empty object is a single record.
    """
    text = F.get_json_object(body, "$.response")
    whole = F.try_parse_json(text)
    as_list = F.try_variant_get(whole, "$", "array<variant>")
    fields = F.from_json(F.when(_kind(whole).startswith("OBJECT"), text), OBJECT)
    lists = F.filter(F.map_entries(fields), lambda e: _kind(e["value"]).startswith("ARRAY"))
    first_list = F.try_variant_get(F.get(lists, 0)["value"], "$", "array<variant>")
    out = F.when(_kind(whole).startswith("ARRAY"), as_list).otherwise(first_list)
    if lone_object:
        single = F.when(
            _kind(whole).startswith("OBJECT") & (F.size(lists) == 0) & (F.size(F.map_keys(fields)) > 0),
            F.array(whole),
        )
        out = F.coalesce(out, single)
    return out


def _is_object(v: Column) -> Column:
    return _kind(v).startswith("OBJECT")


def campaign_daily_records(responses: DataFrame) -> DataFrame:
    """Campaign-day bronze records from campaign-performance responses.

    One row per element of each campaign's ``metrics_list``: the metric's
    fields, the campaign's ``campaign_id, ad_type, ad_name, campaign_placement``
    (the campaign wins a clash) and ``date_iso`` from the ``DD-MM-YYYY`` date.
    Records whose campaign id is NULL or empty text are rejected; 0 is kept.
    Failed calls and non-object elements are skipped.
    """
    good = responses.filter((F.col("endpoint") == CAMPAIGN_DAILY_ENDPOINT) & succeeded(F.col("body")))
    campaigns = good.select(
        "response_id", F.explode(response_records(F.col("body"), lone_object=False)).alias("campaign")
    ).filter(_is_object(F.col("campaign")))
    parent_fields = ["campaign_id", "ad_type", "ad_name", "campaign_placement"]
    c = F.col("campaign")
    metrics = campaigns.select(
        "response_id",
        *[F.try_variant_get(c, f"$.{f}", "variant").alias(f"__{f}") for f in parent_fields],
        F.explode(F.try_variant_get(c, "$.metrics_list", "array<variant>")).alias("metric"),
    ).filter(_is_object(F.col("metric")))
    m = F.from_json(F.to_json(F.col("metric")), OBJECT)
    parent = F.map_from_arrays(
        F.array(*[F.lit(f) for f in parent_fields]), F.array(*[F.col(f"__{f}") for f in parent_fields])
    )
    parent = F.map_filter(parent, lambda k, v: v.isNotNull())
    own = F.map_filter(m, lambda k, v: ~F.array_contains(F.array(*[F.lit(f) for f in parent_fields]), k) | F.isnull(parent[k]))
    date_iso = F.to_date(F.variant_get(F.col("metric"), "$.date", "string"), "dd-MM-yyyy")
    merged = F.map_concat(own, parent)
    record = F.map_concat(
        F.map_filter(merged, lambda k, v: k != "date_iso"),
        F.create_map(F.lit("date_iso"), F.date_format(date_iso, "yyyy-MM-dd").cast("variant")),
    )
    cid_text = F.variant_get(F.col("__campaign_id"), "$", "string")
    rows = metrics.select(
        "response_id",
        cid_text.alias("__cid"),
        date_iso.alias("date_iso"),
        F.to_json(record).alias("raw_data"),
    ).filter(F.col("__cid").isNotNull() & (F.col("__cid") != ""))
    cid = F.col("__cid").cast("bigint")
    return rows.select(
        "response_id",
        F.concat_ws("|", cid.cast("string"), F.date_format("date_iso", "yyyy-MM-dd")).alias("chave_natural"),
        cid.alias("campaign_id"),
        "date_iso",
        "raw_data",
    )


def keyword_records(
    responses: DataFrame,
    snapshot: dt.date | str | Column | None = None,
    catalogue: Iterable[int] | DataFrame | None = None,
) -> DataFrame:
    """Keyword-suggestion records stamped with item, snapshot date and in-catalogue flag.

    ``item_id`` is the request key. ``snapshot`` is the snapshot date; by
    default the Monday of the week the response was fetched (UTC), since
    suggestions are collected weekly. ``catalogue`` holds the item ids that are
    in the catalogue: a collection of ids, a DataFrame with ``item_id``, or
    by default every requested item. Records without a keyword, or for item 0,
    are rejected; keyword text is kept exactly.
    """
    good = responses.filter((F.col("endpoint") == KEYWORD_ENDPOINT) & succeeded(F.col("body")))
    if snapshot is None:
        snap = F.date_trunc("week", F.col("fetched_at")).cast("date")
    elif isinstance(snapshot, Column):
        snap = snapshot
    else:
        snap = date_literal(snapshot)
    records = good.select(
        "response_id",
        F.col("request_key").cast("bigint").alias("item_id"),
        snap.alias("data_snapshot"),
        F.explode(response_records(F.col("body"), lone_object=True)).alias("r"),
    ).filter(_is_object(F.col("r")))
    r = F.col("r")
    typed = records.select(
        "response_id", "item_id",
        F.try_variant_get(r, "$.keyword", "string").alias("keyword"),
        F.try_variant_get(r, "$.search_volume", "string").cast("bigint").alias("search_volume"),
        F.try_variant_get(r, "$.quality_score", "string").cast("bigint").alias("quality_score"),
        F.try_variant_get(r, "$.suggested_bid", "string").cast("decimal(20,9)").alias("suggested_bid"),
        "data_snapshot",
    ).filter(F.col("keyword").isNotNull() & (F.col("keyword") != "") & F.col("item_id").isNotNull() & (F.col("item_id") != 0))
    if catalogue is None:
        in_cat = F.lit(True)
        flagged = typed.withColumn("no_catalogo", in_cat)
    elif isinstance(catalogue, DataFrame):
        cat = catalogue.select(F.col("item_id").cast("bigint").alias("__cat")).distinct()
        flagged = typed.join(cat, typed["item_id"] == cat["__cat"], "left").withColumn(
            "no_catalogo", F.col("__cat").isNotNull()
        )
    else:
        ids = sorted({int(i) for i in catalogue})
        flagged = typed.withColumn("no_catalogo", F.col("item_id").isin(ids) if ids else F.lit(False))
    return flagged.select(
        "response_id", "item_id", "keyword", "search_volume", "quality_score", "suggested_bid",
        "data_snapshot", "no_catalogo",
        F.concat_ws("|", F.col("item_id").cast("string"), F.date_format("data_snapshot", "yyyy-MM-dd"), F.col("keyword")).alias("chave_natural"),
    )
