"""Resolve links against a site root, following RFC 3986 section 5."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockflow.functions.text import strip

# Capture groups: scheme with its colon, authority with its slashes, path, and query with fragment.
_URL_PARTS_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(.*)"
_HTML_WHITESPACE = " \t\n\f\r"


def resolve_url(site_root: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL against ``site_root``, which consists of a scheme and host.

    Case, percent-encoding, query and fragment are preserved.
    """
    link = strip(href, _HTML_WHITESPACE)
    scheme, host, path, query_and_fragment = (
        F.regexp_extract(link, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    root_scheme, root_host = (
        F.regexp_extract(site_root, _URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    absolute_path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    origin = F.concat(
        F.when(scheme == "", root_scheme).otherwise(scheme),
        F.when(host == "", root_host).otherwise(host),
    )
    is_opaque = (scheme != "") & (host == "")
    return F.when(is_opaque, link).otherwise(
        F.concat(origin, _remove_dot_segments(absolute_path), query_and_fragment)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A path that ends in a dot segment refers to a directory, so it needs a trailing slash.
    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = F.regexp_extract_all(terminated_path, F.lit("/([^/]*)"))
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)
