"""Resolve WARC "not modified" revisit records to their original responses.

When a server returns 304 for a conditional request, the crawler stores only that response. The
payload comes from the latest earlier full response for the same URL, provided the validators match.
Its headers are then updated following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    when,
    xxhash64,
)

from rungwise.functions.columns import all_not_null
from rungwise.operators.keyed import first_per_key
from rungwise.operators.series import Series
from rungwise.operators.skew import find_hot_keys, salted_join
from rungwise.sources.scratch import checkpoint

_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers a 304 must not update: hop-by-hop headers, then those describing the stored payload.
_NON_UPDATABLE_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
]


def get_header_values(headers: Column, name: str) -> Column:
    """Return all values of a header, matched case-insensitively. ``name`` must be lowercase."""
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of a header, or null if it is absent. ``name`` must be lowercase."""
    return get(get_header_values(headers, name), 0)


def validators_agree(stored_headers: Column, new_headers: Column) -> Column:
    """Check whether a 304 matches the stored response. Return null if they share no validator.

    ETags take precedence over Last-Modified. A strong ETag in the 304 matches only the same strong
    ETag, while a weak one matches either the weak or the strong form.
    """

    def strip_weak_prefix(etag: Column) -> Column:
        return regexp_replace(etag, "^W/", "")

    stored_etag = get_header(stored_headers, "etag")
    new_etag = get_header(new_headers, "etag")
    etags_match = when(
        new_etag.startswith("W/"),
        strip_weak_prefix(stored_etag) == strip_weak_prefix(new_etag),
    )
    dates_match = get_header(stored_headers, "last-modified") == get_header(
        new_headers, "last-modified"
    )
    return coalesce(etags_match.otherwise(stored_etag == new_etag), dates_match)


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers the 304 does not override, followed by its updatable headers."""
    connection_options = split(
        lower(array_join(get_header_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded = concat(lit(_NON_UPDATABLE_HEADERS), connection_options)
    updates = F.filter(
        new_headers, lambda header: ~array_contains(excluded, lower(header["name"]))
    )

    def drop_overridden(headers: Column, update: Column) -> Column:
        return F.filter(
            headers, lambda header: lower(header["name"]) != lower(update["name"])
        )

    return concat(aggregate(updates, stored_headers, drop_overridden), updates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the output of :func:`rungwise.llm.warc.parse_records`.

    Return one row per revisit with its ``record_id``, ``url``, ``canonical_url`` and ``date``, the
    ``original_id`` and ``original_date`` of the latest complete 200 response strictly before it,
    and an ``outcome``:

    - 'resolved': ``headers`` holds the merged headers and ``payload`` the original payload;
    - 'changed': the validators differ, so the referenced version was never captured;
    - 'unverified': the revisit and the response have no validator in common;
    - 'no_original': there is no such response, or the revisit has no valid URL or date.

    Ties on date go to the response with the greatest record id. Responses are deduplicated, but
    duplicate revisits produce duplicate rows. Other columns are ignored. The as-of join excludes
    payloads. To handle skew, both it and the payload join spread a hot URL across multiple tasks.
    """
    is_not_modified = col("profile").endswith(_NOT_MODIFIED_PROFILE)
    is_revisit = (col("warc_type") == "revisit") & is_not_modified
    is_full_response = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
        & all_not_null("canonical_url", "date")
    )
    digest = xxhash64("record_id", "url", "date", "headers", "payload")
    revisit = struct("record_id", "url", "headers")
    events = checkpoint(
        records.where(is_revisit | is_full_response).select(
            "canonical_url",
            "date",
            when(is_revisit, revisit).alias("revisit"),
            when(
                is_full_response, struct("date", "record_id", digest.alias("digest"))
            ).alias("capture"),
            monotonically_increasing_id().alias("event"),
        )
    )
    # Nulls sort first, so a revisit comes before any response with the same date.
    matched = checkpoint(
        Series.of(events, ["canonical_url"], ["date", "capture", "event"])
        .running_max(original="capture")
        .rows()
        .where(col("revisit").isNotNull())
        .withColumn("digest", col("original.digest"))
    )

    join_keys = ["canonical_url", "digest"]
    responses = records.where(is_full_response).select(
        "canonical_url",
        digest.alias("digest"),
        col("headers").alias("stored"),
        "payload",
    )
    responses = first_per_key(responses, join_keys, "digest")
    hot_keys = find_hot_keys(matched.select(*join_keys))
    joined = salted_join(matched, responses, join_keys, hot_keys, ["event"], "left")

    stored_headers = col("stored")
    new_headers = col("revisit.headers")
    is_match = col("agree")
    outcome = (
        when(col("original").isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
        .otherwise("unverified")
    )
    return joined.withColumn(
        "agree", validators_agree(stored_headers, new_headers)
    ).select(
        "revisit.record_id",
        "revisit.url",
        "canonical_url",
        "date",
        col("original.record_id").alias("original_id"),
        col("original.date").alias("original_date"),
        outcome.alias("outcome"),
        when(is_match, merge_headers(stored_headers, new_headers)).alias("headers"),
        when(is_match, col("payload")).alias("payload"),
    )
