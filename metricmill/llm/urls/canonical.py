"""Column expressions for parsing and canonicalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column

# Captures the host, path and query that follow the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"

# Percent-encoded unreserved characters: letters, digits and "-._~" (RFC 3986).
UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


def extract_host(url: ColumnOrName) -> Column:
    """Extract the raw host with A-Z lowercased; empty if the URL is null or has no ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: ColumnOrName) -> Column:
    """Extract the raw path; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def canonicalize_url(url: ColumnOrName) -> Column:
    """Normalize a URL to ``host/path?query``, or return null if it has no host.

    Removes the scheme, credentials, default ports, ``www.``, the fragment, tracking parameters,
    repeated or trailing slashes and a trailing ``index.html``. Also decodes unreserved characters,
    resolves dot segments and sorts the remaining query parameters.
    """
    url = F.btrim(as_column(url).cast("string"), F.lit(string.whitespace))
    host = F.regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    segments = F.aggregate(
        F.split(_normalize_percent_encoding(extract_path(url)), "/"),
        F.array().cast("array<string>"),
        _resolve_path_segment,
    )
    path = F.regexp_replace(
        F.array_join(segments, "/"), r"(^|/)index\.(html?|php)$", ""
    )
    query_params = F.filter(
        F.split(_normalize_percent_encoding(_part(url, 3)), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(query_params), "&")
    normalized_url = F.concat(host, F.lit("/"), path, F.lit("?"), query)
    return F.when(_part(url, 1) != "", F.regexp_replace(normalized_url, r"\?\z", ""))


def _part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(as_column(url).cast("string"), F.lit("")), URL_PARTS_PATTERN, group
    )


def _resolve_path_segment(segments: Column, segment: Column) -> Column:
    parent = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    return (
        F.when(segment.isin("", "."), segments)
        .when(segment == "..", parent)
        .otherwise(F.array_append(segments, segment))
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        escape = F.substring(token, 1, 3)
        suffix = F.substr(token, F.lit(4))
        decoded = F.unhex(F.substring(token, 2, 2)).cast("string")
        uppercased = F.translate(escape, "abcdef", "ABCDEF")
        return (
            F.when(token.rlike(UNRESERVED_ESCAPE_PATTERN), F.concat(decoded, suffix))
            .when(token.rlike(r"^%\p{XDigit}{2}"), F.concat(uppercased, suffix))
            .otherwise(token)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_token), "")
