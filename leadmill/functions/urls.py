"""URL helpers. They use string operations because scraped URLs are often not valid URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Return the lowercase host, or '' if the URL has no '://'."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))


def openable(link: Column) -> Column:
    """Prepend 'https://' to an already trimmed link unless it has an HTTP(S) scheme. Returns null for an empty link."""
    return F.when(link.rlike(r"\A(?i)https?://"), link).when(
        link != "", F.concat(F.lit("https://"), link)
    )


def resolve_url(link: Column, page_url: Column) -> Column:
    """Resolve an absolute, scheme-relative or root-relative link and drop its fragment. Returns null for other links."""
    target = F.substring_index(link, "#", 1)
    scheme = F.regexp_extract(page_url, r"\A([^/?#]*:)//", 1)
    origin = F.regexp_extract(page_url, r"\A[^/?#]*://[^/?#]*", 0)
    return (
        F.when(target.startswith("http://") | target.startswith("https://"), target)
        .when(target.startswith("//") & (scheme != ""), F.concat(scheme, target))
        .when(target.startswith("/") & (origin != ""), F.concat(origin, target))
    )


def archive_key(url: Column) -> Column:
    """Convert the URL to a file name. Different URLs can map to the same key."""
    without_schemes = F.replace(F.replace(url, F.lit("https://")), F.lit("http://"))
    return F.translate(without_schemes, "/?&", "___")
