"""URL parsing and normalization for grouping and sorting pages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substring,
    when,
)

MAX_KEY_CHARS = 500

# Skips the optional scheme and user info, then captures the host, port, and path with query.
_URL_PATTERN = r"(?s)^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^#]*)"


def host(url: Column) -> Column:
    """Return the lowercase host without a leading ``www.``, or an empty string for a null URL."""
    hostname = lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))
    return regexp_replace(hostname, r"^www\d*\.|\.$", "")


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a domain's pages together, e.g. ``org,example,blog)/a?b``.

    The scheme, user info, default ports and fragment are dropped. Keys contain no spaces or control
    characters, and overlong keys are truncated with a hash suffix. A null URL maps to ``)/``.
    """
    url = make_valid_utf8(coalesce(url, lit("")))
    reversed_host = array_join(reverse(split(host(url), r"\.")), ",")
    port = regexp_replace(regexp_extract(url, _URL_PATTERN, 2), "^:(80|443)?$", "")
    path = regexp_replace(regexp_extract(url, _URL_PATTERN, 3), "^/?", "/")
    key = regexp_replace(
        concat(reversed_host, port, lit(")"), path), r"[\x00-\x20]", "%20"
    )
    truncated_key = concat(substring(key, 1, MAX_KEY_CHARS - 32), md5(key))
    return when(length(key) <= MAX_KEY_CHARS, key).otherwise(truncated_key)
