"""Extract email addresses and social media links from web pages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.text import (
    any_of,
    contains_any,
    contains_any_ignore_case,
    null_to_empty,
)

# Matches an email address.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

# Skips to the next '@' and backtracks to the start of the preceding word; an '@' that is not part of an
# address yields an empty match. Searching with EMAIL_PATTERN directly would retry from every letter
# of every word, which is slow on any page and quadratic on long unbroken tokens.
_NEXT_EMAIL_PATTERN = (
    rf"\G(?>(?:[^@]*[^@A-Za-z0-9._%+-])?)(?:({EMAIL_PATTERN})|[^@]*@?)"
)

# Substrings of placeholder addresses and of addresses embedded by site builders and error trackers.
EMAIL_BLOCKLIST = (
    "example",
    "domain",
    "email.com",
    "yourmail",
    "sentry",
    "wixpress",
    "squarespace",
)

# Used to exclude image file names such as logo@2x.png, which also match the email pattern.
IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg", ".webp", ".svg", ".gif")

# The domain that identifies each network. Order sets the priority when a link contains several domains.
SOCIAL_DOMAINS = {
    "instagram": "instagram.com",
    "facebook": "facebook.com",
    "linkedin": "linkedin.com",
}


def email_matches(html: Column) -> Column:
    """Return all email pattern matches in the raw HTML, in document order."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_NEXT_EMAIL_PATTERN), 1), "")


def first_email(html: Column, blocklist: Sequence[str] = EMAIL_BLOCKLIST) -> Column:
    """Return the first address that contains no blocklisted substring (case-insensitive), or ''."""
    return null_to_empty(
        F.get(
            F.filter(
                email_matches(html),
                lambda email: ~contains_any_ignore_case(email, blocklist),
            ),
            0,
        )
    )


def extract_distinct_emails(html: Column) -> Column:
    """Return sorted, distinct addresses, excluding image file names. Case is preserved and significant."""

    def is_image(match: Column) -> Column:
        return any_of(
            F.lower(match).endswith(extension) for extension in IMAGE_EXTENSIONS
        )

    return F.sort_array(
        F.filter(F.array_distinct(email_matches(html)), lambda match: ~is_image(match))
    )


def extract_first_social_links(links: Column) -> Column:
    """Return a struct with the first link per network, or ''. Each link fills the first empty field it matches."""
    return _assign_social_links(links, replace=False)


def extract_last_social_links(links: Column) -> Column:
    """Return a struct with the last link per network, or ''. Each link is assigned to the first network it matches."""
    return _assign_social_links(links, replace=True)


def _assign_social_links(links: Column, replace: bool) -> Column:
    def assign_link(acc: Column, link: Column) -> Column:
        branches = []
        for network, domain in SOCIAL_DOMAINS.items():
            should_assign = (
                link.contains(domain)
                if replace
                else link.contains(domain) & (acc[network] == "")
            )
            fields = (
                (link if name == network else acc[name]).alias(name)
                for name in SOCIAL_DOMAINS
            )
            branches.append(F.when(should_assign, F.struct(*fields)))
        return F.coalesce(*branches, acc)

    social_links = F.filter(
        links, lambda link: contains_any(link, SOCIAL_DOMAINS.values())
    )
    return F.aggregate(
        social_links,
        F.struct(*(F.lit("").alias(name) for name in SOCIAL_DOMAINS)),
        assign_link,
    )
