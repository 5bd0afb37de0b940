"""Brute-force reference implementations of queries that SQL cannot express, using Python's HTML, JSON and CSV parsers.

Each public property of `BruteForce` is named after a query and returns that query's expected rows as tuples.
"""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from functools import cache, cached_property
from html.parser import HTMLParser

import pyarrow.parquet as pq

CONTACT_COLUMNS = (
    "business_name",
    "phone",
    "website",
    "address",
    "instagram",
    "facebook",
    "linkedin",
    "email",
    "city",
)
LEAD_COLUMNS = (*CONTACT_COLUMNS, "spin", "scraped_at")
TEXT_COLUMNS = (*LEAD_COLUMNS, "business_type", "country")
SOCIAL_NETWORKS = ("instagram", "facebook", "linkedin")
EMPTY_SITE_CONTACTS = (None, "", "", "", "")
TABLE_LEVELS = {"thead": 1, "tbody": 1, "tfoot": 1, "tr": 2, "td": 3, "th": 3}

# The email pattern and keyword lists are duplicated on purpose, so tests catch mistakes in the library's copies.
EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
PLACEHOLDER_EMAILS = (
    "example",
    "domain",
    "email.com",
    "yourmail",
    "sentry",
    "wixpress",
    "squarespace",
)
IMAGE_EXTENSIONS = (".png", ".jpg", ".jpeg", ".webp", ".svg", ".gif")
WIKI_NAMESPACES = ("File:", "Special:", "Category:", "Help:", "Wikipedia:", "Template:")
NON_CITY_KEYWORDS = (
    "census, population, metropolitan, urban agglomeration, state, province, territory, district, region, "
    "wikipedia, citation, reference, list of, municipal corporation, capital, country"
).split(", ")
INTERSTITIAL_PHRASES = (
    "before you continue, sign in, consent, google accounts, verify it's you, choose an account, we use cookies"
).split(", ")
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)


def contains_any(text, substrings):
    return any(substring in text for substring in substrings)


class Element:
    def __init__(self, name, attributes):
        self.name = name
        self.attributes = attributes
        self.children = []

    def walk(self):
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack += node.children[::-1]

    def all(self, *names):
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node.name in names
        ]

    def first(self, name, attribute=None, predicate=None):
        return next(
            (
                node
                for node in self.all(name)
                if predicate is None or predicate(node.attributes.get(attribute, ""))
            ),
            None,
        )

    def hrefs(self):
        return [
            link.attributes["href"]
            for link in self.all("a")
            if "href" in link.attributes
        ]


def get_text(element):
    nodes = element.walk() if element else ()
    return "".join(
        node if isinstance(node, str) else "\n" * (node.name == "br") for node in nodes
    )


def get_compact_text(element):
    return element and "".join(
        node.strip() for node in element.walk() if isinstance(node, str)
    )


class _TreeBuilder(HTMLParser):
    """Build an `Element` tree, merging the text chunks that `HTMLParser` emits when text contains a '<'."""

    def __init__(self):
        super().__init__()
        self.open, self.in_text = [Element("", {})], False

    def _end_table_parts(self, names):
        """Close the outermost open element in the innermost table whose tag is in `names`."""
        start = max(
            (
                depth
                for depth, element in enumerate(self.open)
                if element.name == "table"
            ),
            default=0,
        )
        depths = (
            depth
            for depth in range(start, len(self.open))
            if self.open[depth].name in names
        )
        del self.open[next(depths, len(self.open)) :]

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_LEVELS:
            self._end_table_parts(
                [
                    name
                    for name, level in TABLE_LEVELS.items()
                    if level >= TABLE_LEVELS[tag]
                ]
            )
        element, self.in_text = (
            Element(tag, {name: value or "" for name, value in reversed(attrs)}),
            False,
        )
        self.open[-1].children.append(element)
        if tag not in ("br", "img", "meta", "input"):
            self.open.append(element)

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if tag in TABLE_LEVELS:
            self._end_table_parts([tag])
        elif depths:
            del self.open[depths[-1] :]

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        parent = self.open[-1]
        if parent.name not in ("script", "style"):
            parent.children.append(
                parent.children.pop() + data if self.in_text else data
            )
            self.in_text = True


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def to_number(text):
    text = (text or "").strip()
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def parse_csv(content):
    """Parse CSV text into (status, header, records). An appended sentinel line detects unclosed quotes."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}") + "\nthe end"
    *rows, last_row = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    if last_row != ["the end"] or any(len(row) > len(rows[0]) for row in rows):
        return "malformed", [], []
    return ("ok", rows[0], rows[1:]) if len(rows) > 1 else ("no_leads", [], [])


def clean_text(value):
    return "" if value in (None, "nan", "0", "0.0", "None") else value.strip()


def compute_derived_fields(lead):
    """Return the lead's website, email and social media flags, completeness, score and priority."""
    weights = {
        "phone": 20,
        "website": 20,
        "email": 40,
        "instagram": 10,
        "facebook": 5,
        "linkedin": 5,
    }
    points = [weight for name, weight in weights.items() if lead[name]]
    flags = (
        "Yes" if any(pick(lead, names)) else "No"
        for names in (["website"], ["email"], SOCIAL_NETWORKS)
    )
    priority = ("Cold", "Warm", "Hot")[(sum(points) >= 40) + (sum(points) >= 70)]
    return (*flags, round(len(points) * 100 / 6, 2), sum(points), priority)


def clean_and_rank(leads):
    """Clean, deduplicate and rank leads given in arrival order. Return (id, lead, text and derived values) tuples."""
    leads = [
        lead | {name: clean_text(lead.get(name)) for name in TEXT_COLUMNS}
        for lead in leads
    ]
    leads = deduplicate_by_key(leads, run_and_name)
    leads = deduplicate_by_key(
        leads, lambda lead: (lead["spin"], lead["email"] or id(lead))
    )
    leads = deduplicate_by_key(
        leads, lambda lead: (lead["spin"], lead["phone"] or id(lead))
    )
    scored = [
        (lead, (*pick(lead, TEXT_COLUMNS), *compute_derived_fields(lead)))
        for lead in leads
        if lead["business_name"]
    ]
    return [
        (lead_id, *pair)
        for lead_id, pair in enumerate(sorted(scored, key=lambda pair: -pair[1][-2]))
    ]


def pick(record, columns):
    return tuple(record[name] for name in columns)


def deduplicate_by_key(records, key):
    first_by_key = {}
    for record in records:
        first_by_key.setdefault(key(record), record)
    return list(first_by_key.values())


def run_and_name(lead):
    return lead["spin"] or "", lead["business_name"] or ""


class BruteForce:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def _table(self, name, *order_by):
        return sorted(
            pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist(),
            key=lambda row: pick(row, order_by),
        )

    @cached_property
    def _jobs(self):
        jobs = {}
        for job in self._table("scrape_jobs", "job_id"):
            business_type = (job["business_type"] or "").strip()
            country = (job["country"] or "").strip()
            started_at = job["started_at"]
            limit = 30 if job["max_cities"] is None else job["max_cities"]
            if business_type and country and 1 <= limit <= 200:
                run = {
                    "spin": f"{business_type} in {country} ({started_at:%Y-%m-%d %H:%M})",
                    "scraped_at": f"{started_at:%Y-%m-%d %H:%M:%S}",
                }
                jobs[job["job_id"]] = {
                    "business_type": business_type,
                    "country": country,
                    "limit": limit,
                    **run,
                }
        return jobs

    def _replies(self, request_kind):
        latest = {
            r["request"]: r
            for r in self._table("city_responses", "response_id")
            if r["request_kind"] == request_kind
        }
        for response in latest.values():
            try:
                yield response, json.loads(response["body"] or "")
            except ValueError:
                yield response, None

    @cached_property
    def city_source_candidates(self):
        titles = (
            "cities_in_{}_by_population",
            "cities_and_towns_in_{}",
            "largest_cities_in_{}",
            "cities_in_{}",
        )
        result = []
        for country in {job["country"] for job in self._jobs.values()}:
            name = country.title().replace(" ", "_")
            result += [
                (country, rank, "parse", "List_of_" + title.format(name))
                for rank, title in enumerate(titles, 1)
            ]
            result.append(
                (country, 5, "search", f"list of cities in {country} by population")
            )
        return result

    @cached_property
    def decode_page_responses(self):
        result = []
        for response, body in self._replies("parse"):
            html = get_nested(body, "parse", "text", "*")
            error_checks = {
                "http_error": response["status"] != 200,
                "bad_json": not isinstance(body, dict),
                "api_error": isinstance(body, dict) and "error" in body,
                "no_text": not isinstance(html, str),
            }
            outcome = next(
                (name for name, failed in error_checks.items() if failed), "ok"
            )
            result.append(
                (
                    response["request"],
                    response["response_id"],
                    outcome,
                    html if outcome == "ok" else None,
                )
            )
        return result

    @cached_property
    def explode_search_hits(self):
        return [
            (response["request"], rank, hit["title"])
            for response, body in self._replies("search")
            if response["status"] == 200
            and isinstance(get_nested(body, "query", "search"), list)
            for rank, hit in enumerate(body["query"]["search"][:5], 1)
            if isinstance(get_nested(hit, "title"), str) and hit["title"]
        ]

    @cached_property
    def extract_table_cells(self):
        return [
            (
                request,
                table_no,
                row_no,
                cell_no,
                get_compact_text(cell),
                get_compact_text(cell.first("a")),
            )
            for request, _, _, html in self.decode_page_responses
            for table_no, table in enumerate(
                t
                for t in parse_html(html).all("table")
                if "wikitable" in t.attributes.get("class", "").split()
            )
            for row_no, row in enumerate(table.all("tr"))
            for cell_no, cell in enumerate(row.all("td", "th"))
        ]

    @cached_property
    def extract_city_lists(self):
        tables = defaultdict(lambda: defaultdict(list))
        city_lists = {}
        for request, table_no, row_no, _, text, link in self.extract_table_cells:
            tables[request, table_no][row_no].append(link if row_no else text)
        for (request, table_no), table in tables.items():
            city_columns = [
                i
                for i, text in enumerate(table.pop(0, []))
                if re.search("city|name|town", text.lower())
            ]
            candidates = (
                next(row[i] for i in (*city_columns[:1], 1, 0) if i < len(row))
                for row in table.values()
            )
            names = [
                n
                for n in dict.fromkeys(candidates)
                if n and 3 <= len(n) <= 39 and not n.isdigit()
            ]
            names = [
                name
                for name in names
                if not contains_any(name.lower(), NON_CITY_KEYWORDS)
            ]
            if len(names) >= 5:
                city_lists.setdefault(
                    request,
                    [
                        (request, rank, name, table_no)
                        for rank, name in enumerate(names, 1)
                    ],
                )
        return [row for rows in city_lists.values() for row in rows]

    @cached_property
    def resolve_cities(self):
        city_lists = defaultdict(list)
        hits = defaultdict(list)
        candidates = defaultdict(list)
        for request, _, city, _ in self.extract_city_lists:
            city_lists[request].append(city)
        for request, _, title in self.explode_search_hits:
            hits[request].append(("search", title))
        for country, _, kind, request in self.city_source_candidates:
            candidates[country] += (
                [("guess", request)] if kind == "parse" else hits[request]
            )
        result = []
        for country, pages in candidates.items():
            source, page = next(
                (pair for pair in pages if pair[1] in city_lists), ("country", None)
            )
            result += [
                (country, rank, city, source, page)
                for rank, city in enumerate(city_lists.get(page, [country]), 1)
            ]
        return result

    @cached_property
    def plan_searches(self):
        result = []
        for job_id, job in self._jobs.items():
            for country, rank, city, _, _ in self.resolve_cities:
                if country == job["country"] and rank <= job["limit"]:
                    query = f"{job['business_type']} in {city}"
                    url = f"https://maps.test/maps/search/{query.replace(' ', '+')}?hl=en&gl=in"
                    result.append((job_id, rank, city, query, url))
        return result

    @cached_property
    def pending_cities(self):
        completed = {
            (entry["job_id"], (entry["city"] or "").strip())
            for entry in self._table("city_ledger")
        }
        pending = defaultdict(list)
        for job_id, rank, city, _, url in self.plan_searches:
            if (job_id, city) not in completed:
                pending[job_id].append((job_id, rank, city, url))
        return [
            (*row, index, len(rows))
            for rows in pending.values()
            for index, row in enumerate(rows, 1)
        ]

    @cached_property
    def _search_pages(self):
        pages = self._table("search_pages", "page_id")
        for page in pages:
            feed = parse_html(page["html"]).first("div", "role", "feed".__eq__)
            page["links"] = feed and list(
                dict.fromkeys(
                    h.partition("&")[0] for h in feed.hrefs() if "/place/" in h
                )
            )
        return pages

    @cached_property
    def _feeds(self):
        return {
            (page["job_id"], page["url"]): page
            for page in self._search_pages
            if page["links"] is not None
        }

    @cached_property
    def extract_listing_links(self):
        return [
            (page["page_id"], rank, page["job_id"], link)
            for page in self._search_pages
            for rank, link in enumerate(page["links"] or [], 1)
        ]

    @cached_property
    def sample_links(self):
        return [
            (*search_key, rank, page["city"], link, len(page["links"]))
            for search_key, page in self._feeds.items()
            for rank, link in enumerate(page["links"][:3], 1)
        ]

    @cached_property
    def quarantine_failed_pages(self):
        return [
            (
                *pick(page, ("page_id", "job_id", "url")),
                re.sub(r"[^\w-]", "_", page["city"], flags=re.ASCII),
                *(
                    ("not_loaded", None)
                    if page["html"] is None
                    else ("no_feed", len(page["html"]))
                ),
            )
            for page in self._search_pages
            if page["links"] is None
        ]

    @cached_property
    def _listings(self):
        def get_visible_text(element):
            return (
                get_text(element)
                .translate({0xE0B0: None, 0xE0C8: None, ord("\n"): " "})
                .strip()
            )

        pages = [
            page
            for page in self._table("listing_pages", "attempt", "page_id")
            if page["html"] is not None
        ]
        for page in pages:
            tree = parse_html(page["html"])
            page["title"] = get_text(tree.first("title")).strip()
            page["business_name"] = (
                get_visible_text(tree.first("h1"))
                or page["title"].partition(" - Google")[0].strip()
            )
            page["phone"] = get_visible_text(
                tree.first("button", "data-item-id", lambda value: "phone" in value)
            )
            page["address"] = get_visible_text(
                tree.first("button", "data-item-id", "address".__eq__)
            )
            link = tree.first("a", "data-item-id", "authority".__eq__)
            page["website"] = link.attributes.get("href", "") if link else ""
            interstitial_checks = {
                "consent_url": "consent.google" in (page["final_url"] or "").lower(),
                "consent_title": contains_any(
                    page["title"].lower(), INTERSTITIAL_PHRASES
                ),
                "consent_name": contains_any(
                    page["business_name"].lower(), INTERSTITIAL_PHRASES
                ),
            }
            page["verdict"] = next(
                (name for name, matched in interstitial_checks.items() if matched),
                "kept",
            )
        return pages

    @cached_property
    def extract_listing_fields(self):
        columns = (
            "page_id",
            "url",
            "title",
            "business_name",
            "phone",
            "address",
            "website",
        )
        return [pick(page, columns) for page in self._listings]

    @cached_property
    def reject_interstitials(self):
        return [pick(page, ("page_id", "url", "verdict")) for page in self._listings]

    @cached_property
    def attach_listing_pages(self):
        pages_by_url = {
            page["url"]: page
            for page in reversed(self._listings)
            if page["attempt"] in (1, 2)
        }
        result = []
        for link in {row[-1] for row in self.extract_listing_links}:
            page, null_fields = pages_by_url.get(link), (None,) * 4
            if page is None:
                result.append((link, "no_page", None, *null_fields))
            elif page["verdict"] == "kept" and any(pick(page, CONTACT_COLUMNS[:4])):
                result.append(
                    (link, "lead", page["page_id"], *pick(page, CONTACT_COLUMNS[:4]))
                )
            else:
                outcome = "empty" if page["verdict"] == "kept" else "interstitial"
                result.append((link, outcome, page["page_id"], *null_fields))
        return result

    @cached_property
    def _sites(self):
        sites = {
            p["url"]: p
            for p in self._table("site_pages", "fetched_at", "page_id")
            if p["html"] is not None
        }
        for page in sites.values():
            tree = parse_html(page["html"])
            page.update(hrefs=tree.hrefs(), title=get_text(tree.first("title")).strip())
            page["matches"] = EMAIL_PATTERN.findall(page["html"])
            page["emails"] = sorted(
                {m for m in page["matches"] if not m.lower().endswith(IMAGE_EXTENSIONS)}
            )
        return sites

    @cached_property
    def extract_site_contacts(self):
        result = []
        for url, page in self._sites.items():
            links = {}
            for href in page["hrefs"]:
                links.setdefault(
                    next(
                        (
                            n
                            for n in SOCIAL_NETWORKS
                            if n not in links and f"{n}.com" in href
                        ),
                        None,
                    ),
                    href,
                )
            email = next(
                (
                    match
                    for match in page["matches"]
                    if not contains_any(match.lower(), PLACEHOLDER_EMAILS)
                ),
                "",
            )
            result.append(
                (
                    url,
                    page["page_id"],
                    email,
                    *(links.get(network, "") for network in SOCIAL_NETWORKS),
                )
            )
        return result

    @cached_property
    def stream_site_contacts(self):
        return [
            (*row[:2], self._sites[row[0]]["fetched_at"], *row[2:])
            for row in self.extract_site_contacts
        ]

    @cached_property
    def _contacts_by_website(self):
        return {url: rest for url, *rest in self.extract_site_contacts if url}

    @cached_property
    def attach_contacts(self):
        websites = {
            lead["seq"]: (lead["website"] or "").strip()
            for lead in self._table("raw_leads")
        }
        return [
            (seq, url, *self._contacts_by_website.get(url, EMPTY_SITE_CONTACTS))
            for seq, url in websites.items()
        ]

    @cached_property
    def refresh_lead_contacts(self):
        result = []
        for _, lead, old_values in clean_and_rank(self._table("raw_leads", "seq")):
            site_contacts = zip(
                ("email", *SOCIAL_NETWORKS),
                self._contacts_by_website.get(lead["website"], EMPTY_SITE_CONTACTS)[1:],
            )
            updates = {
                name: value for name, value in site_contacts if value and not lead[name]
            }
            updated_lead = lead | updates
            result.append(
                (
                    *pick(updated_lead, ("seq", "email", *SOCIAL_NETWORKS)),
                    len(updates),
                    old_values[-2],
                    *compute_derived_fields(updated_lead)[3:],
                )
            )
        return result

    @cached_property
    def last_social_links(self):
        result = []
        for url, page in self._sites.items():
            links = {
                next((n for n in SOCIAL_NETWORKS if f"{n}.com" in href), None): href
                for href in page["hrefs"]
            }
            result.append(
                (
                    url,
                    page["page_id"],
                    [*page["matches"], ""][0],
                    *(links.get(n, "") for n in SOCIAL_NETWORKS),
                )
            )
        return result

    @cached_property
    def summarize_pages(self):
        return [
            (
                url,
                re.split("[/?#:]", url.partition("://")[2])[0].lower(),
                page["title"],
                ",".join(page["emails"]),
                len(page["hrefs"]),
                f"{page['fetched_at']:%Y-%m-%d %H:%M:%S}",
            )
            for url, page in self._sites.items()
        ]

    @cached_property
    def prospect_sites(self):
        pages_by_website, result = defaultdict(list), []
        for url, website, *_ in sorted(self.summarize_pages):
            pages_by_website[website].append(self._sites[url])
        for website, pages in pages_by_website.items():
            emails = {email for page in pages for email in page["emails"]}
            tier = ("Low", "Medium", "High")[(len(emails) >= 2) + (len(emails) >= 5)]
            company = next((page["title"] for page in pages if page["title"]), website)
            message = f"Hello {company},\n\nMay we show you how to reach more customers?\n\nKind regards"
            aggregates = (len(pages), len(emails), min(emails, default=""))
            result.append(
                (website, *aggregates, tier, company, "Ecommerce", "High", message)
            )
        return [row for row in result if row[0]]

    @cached_property
    def filter_crawl_links(self):
        return [
            (url, href, mentions)
            for url, page in self._sites.items()
            for href, mentions in Counter(page["hrefs"]).items()
            if "/wiki/" in href and not contains_any(href, WIKI_NAMESPACES)
        ]

    @cached_property
    def crawl_depths(self):
        outlinks = defaultdict(set)
        for url, href, _ in self.filter_crawl_links:
            link, origin = href.partition("#")[0], re.match("([^/]*:)//[^/?#]*", url)
            if link.startswith(("http://", "https://")):
                outlinks[url].add(link)
            elif link.startswith("/") and origin:
                outlinks[url].add(origin[link.startswith("//")] + link)
        frontier = sorted(url for url in self._sites if "/wiki/" not in url)
        visited = dict.fromkeys(frontier, (0, None))
        while frontier:
            previously_visited = set(visited)
            for url in frontier:
                for target in outlinks[url]:
                    visited.setdefault(target, (visited[url][0] + 1, url))
            frontier = sorted(set(visited) - previously_visited)
        return [
            (url, depth, url in self._sites, parent)
            for url, (depth, parent) in visited.items()
        ]

    @cached_property
    def _searches(self):
        """Return all planned searches in order, each with its link outcomes and leads."""
        listings = {link: rest for link, *rest in self.attach_listing_pages}
        searches = []
        for job_id, city_rank, city, _, url in self.plan_searches:
            job, feed = self._jobs[job_id], self._feeds.get((job_id, url))
            search = dict(
                job_id=job_id,
                city_rank=city_rank,
                city=city,
                spin=job["spin"],
                scraped_at=job["scraped_at"],
            )
            visits = [listings[link] for link in feed["links"]] if feed else []
            leads = [
                search
                | dict(zip(CONTACT_COLUMNS, fields), link_rank=rank)
                | dict(
                    zip(
                        ("email", *SOCIAL_NETWORKS),
                        self._contacts_by_website.get(fields[2], EMPTY_SITE_CONTACTS)[
                            1:
                        ],
                    )
                )
                for rank, (outcome, _, *fields) in enumerate(visits, 1)
                if outcome == "lead"
            ]
            search |= {"url": url, "links": feed["links"] if feed else []}
            searches.append(
                search
                | {
                    "failed": feed is None,
                    "outcomes": [v[0] for v in visits],
                    "leads": leads,
                }
            )
        return searches

    @cached_property
    def _harvest(self):
        return deduplicate_by_key(
            (lead for search in self._searches for lead in search["leads"]),
            run_and_name,
        )

    @cached_property
    def harvest_leads(self):
        return [
            pick(lead, ("job_id", "city_rank", "link_rank", *LEAD_COLUMNS))
            for lead in self._harvest
        ]

    @cached_property
    def quick_harvest(self):
        leads = (
            lead
            for search in self._searches
            for lead in search["leads"]
            if lead["link_rank"] <= 3
        )
        return [
            pick(lead, ("job_id", "city_rank", "link_rank", *LEAD_COLUMNS))
            for lead in deduplicate_by_key(leads, run_and_name)
        ]

    @cached_property
    def harvest_funnel(self):
        result = []
        for job_id in self._jobs:
            searches = [
                search for search in self._searches if search["job_id"] == job_id
            ]
            outcomes = [
                outcome for search in searches for outcome in search["outcomes"]
            ]
            unique_leads = [lead for lead in self._harvest if lead["job_id"] == job_id]
            outcome_counts = map(
                outcomes.count, ("no_page", "interstitial", "empty", "lead")
            )
            non_empty_counts = (
                sum(bool(lead[name]) for lead in unique_leads)
                for name in ("website", "email")
            )
            failed_count = sum(search["failed"] for search in searches)
            result.append(
                (
                    job_id,
                    len(searches),
                    failed_count,
                    len(outcomes),
                    *outcome_counts,
                    len(unique_leads),
                    *non_empty_counts,
                )
            )
        return result

    @cached_property
    def city_yield(self):
        stored_counts = Counter(
            run_label
            for run_label, _ in set(map(run_and_name, self._table("raw_leads")))
        )
        names_by_job, result = defaultdict(set), []
        for search in self._searches:
            seen_names = names_by_job[search["job_id"]]
            seen_names.update(lead["business_name"] for lead in search["leads"])
            total = (
                len(seen_names) + stored_counts.total() - stored_counts[search["spin"]]
            )
            counts = (
                len(search["outcomes"]),
                len(search["leads"]),
                len(seen_names),
                total,
            )
            result.append((*pick(search, ("job_id", "city_rank", "city")), *counts))
        return result

    @cached_property
    def resume_harvest(self):
        resumed_ids = {entry["job_id"] for entry in self._table("city_ledger")} & set(
            self._jobs
        )
        run_labels = {self._jobs[job_id]["spin"] for job_id in resumed_ids}
        pending = {row[:2] for row in self.pending_cities if row[0] in resumed_ids}
        stored_leads = [
            lead
            for lead in self._table("raw_leads", "seq")
            if lead["spin"] in run_labels
        ]
        new_leads = [
            lead
            for s in self._searches
            if (s["job_id"], s["city_rank"]) in pending
            for lead in s["leads"]
        ]
        return [
            (
                "stored" if "seq" in lead else "new",
                *(lead[name] or "" for name in LEAD_COLUMNS),
            )
            for lead in deduplicate_by_key(stored_leads + new_leads, run_and_name)
        ]

    @cached_property
    def harvest_and_score(self):
        run_labels = {job["spin"] for job in self._jobs.values()}
        history = [
            lead
            for lead in self._table("raw_leads", "seq")
            if lead["spin"] not in run_labels
        ]
        ranked = clean_and_rank(history + self._harvest)
        return [
            (lead_id, "history" if "seq" in lead else "harvest", *values)
            for lead_id, lead, values in ranked
        ]

    @cached_property
    def run_job_batch(self):
        batch_leads = [lead | self._jobs[lead["job_id"]] for lead in self._harvest]
        merged = deduplicate_by_key(
            self._table("saved_leads", "seq") + batch_leads,
            lambda lead: lead["business_name"] or "",
        )
        return [
            (lead_id, lead.get("job_id"), *values)
            for lead_id, lead, values in clean_and_rank(merged)
        ]

    @cached_property
    def resume_after_batch(self):
        resumed_ids = {entry["job_id"] for entry in self._table("city_ledger")}
        run_labels = {
            job["spin"]
            for job_id, job in self._jobs.items()
            if job_id not in resumed_ids
        }
        pending = {row[:2] for row in self.pending_cities if row[0] in resumed_ids}
        raw_leads = self._table("raw_leads", "seq")
        leads_by_origin = {
            "scored": [
                dict(zip(TEXT_COLUMNS, values))
                for _, _, values in clean_and_rank(raw_leads)
            ],
            "history": [lead for lead in raw_leads if lead["spin"] not in run_labels],
            "batch": [
                lead
                for s in self._searches
                if s["job_id"] not in resumed_ids
                for lead in s["leads"]
            ],
        }
        tagged_leads = (
            lead | {"origin": origin}
            for origin, leads in leads_by_origin.items()
            for lead in leads
        )
        stored_leads = deduplicate_by_key(
            tagged_leads, lambda lead: lead["business_name"] or ""
        )
        new_leads = [
            lead
            for s in self._searches
            if (s["job_id"], s["city_rank"]) in pending
            for lead in s["leads"]
        ]
        return [
            (
                lead.get("origin", "resumed"),
                *(lead[name] or "" for name in LEAD_COLUMNS),
            )
            for lead in deduplicate_by_key([*stored_leads, *new_leads], run_and_name)
        ]

    @cached_property
    def stream_harvest(self):
        return self.harvest_leads

    @cached_property
    def harvest_with_restart(self):
        last_completed = {}
        for event in self._table("run_events"):
            city_index = {
                "run_done": math.inf,
                "city_done": event["city_index"] or 0,
            }.get(event["event_type"], 0)
            last_completed[event["run_id"]] = max(
                city_index, last_completed.get(event["run_id"], 0)
            )
        completed = [
            s
            for s in self._searches
            if s["city_rank"] <= last_completed.get(s["job_id"], math.inf)
        ]
        partial_leads = deduplicate_by_key(
            (lead for search in completed for lead in search["leads"]), run_and_name
        )
        return [
            (stage, *pick(lead, ("job_id", "city_rank", "link_rank", *LEAD_COLUMNS)))
            for stage, leads in (("stopped", partial_leads), ("resumed", self._harvest))
            for lead in leads
        ]

    @cached_property
    def harvest_with_progress(self):
        fields = ("city", "index", "cities", "business", "businesses", "leads", "total")
        events_by_job = {job_id: [("run_start", {})] for job_id in self._jobs}
        city_counts = Counter(search["job_id"] for search in self._searches)
        for search, (job_id, rank, city, link_count, lead_count, _, total) in zip(
            self._searches, self.city_yield
        ):
            city_payload, business_payload = dict(
                city=city, index=rank, cities=city_counts[job_id]
            ), dict(city=city, businesses=link_count)
            events_by_job[job_id] += [
                ("city_start", city_payload),
                *([] if search["failed"] else [("businesses_found", business_payload)]),
            ]
            events_by_job[job_id] += [
                ("business_progress", business_payload | {"business": i})
                for i in range(1, link_count + 1)
            ]
            events_by_job[job_id].append(
                ("city_done", city_payload | {"leads": lead_count, "total": total})
            )
        return [
            (job_id, event_no, event_type, *map(payload.get, fields))
            for job_id, events in events_by_job.items()
            for event_no, (event_type, payload) in enumerate(
                [*events, ("run_done", {"total": events[-1][1]["total"]})], 1
            )
        ]

    @cached_property
    def harvest_backlog(self):
        attempts = Counter(
            ("search", page["url"], page["job_id"])
            for page in self._table("search_pages")
        )
        attempts.update(
            (source, page["url"])
            for source in ("listing", "site")
            for page in self._table(f"{source}_pages")
        )
        loaded_urls = {url for url, *_ in self.extract_site_contacts} | {""}
        backlog = [
            (search, "search", search["url"])
            for search in self._searches
            if search["failed"]
        ]
        visits = (
            (search, *visit)
            for search in self._searches
            for visit in zip(search["links"], search["outcomes"])
        )
        backlog += [
            (search, "listing", url)
            for search, url, outcome in visits
            if outcome == "no_page"
        ]
        backlog += [
            (lead, "site", lead["website"])
            for lead in self._harvest
            if lead["website"] not in loaded_urls
        ]
        return [
            (
                record["job_id"],
                source,
                url,
                record["city_rank"],
                attempts[source, url] + attempts[source, url, record["job_id"]],
            )
            for record, source, url in deduplicate_by_key(
                backlog, lambda item: (item[0]["job_id"], *item[1:])
            )
        ]

    def _with_deliveries(self, history):
        incoming = (
            lead
            for lead in self._table("incoming_leads", "seq")
            if lead["job_id"] in self._jobs
        )
        delivered = [
            lead | self._jobs[lead["job_id"]] | {"origin": "delivery"}
            for lead in incoming
        ]
        run_labels = {lead["spin"] for lead in delivered}
        return [lead for lead in history if lead["spin"] not in run_labels] + delivered

    @cached_property
    def batch_into_history(self):
        run_labels = {job["spin"] for job in self._jobs.values()}
        leads = [
            lead | {"origin": "saved"} for lead in self._table("saved_leads", "seq")
        ]
        leads += [
            lead | {"origin": "history"}
            for lead in self._table("raw_leads", "seq")
            if lead["spin"] not in run_labels
        ]
        leads += [
            lead | self._jobs[lead["job_id"]] | {"origin": "batch"}
            for lead in self._harvest
        ]
        history = self._with_deliveries(
            deduplicate_by_key(leads, lambda lead: lead["business_name"] or "")
        )
        return [
            (lead_id, lead["origin"], *values)
            for lead_id, lead, values in clean_and_rank(history)
        ]

    @cached_property
    def publish_lead_changes(self):
        history = self._table("raw_leads", "seq")
        old, new = (
            {run_and_name(lead): values for _, lead, values in clean_and_rank(leads)}
            for leads in (history, self._with_deliveries(history))
        )
        changed_columns = {
            key: [
                name for name, a, b in zip(TEXT_COLUMNS, old[key], new[key]) if a != b
            ]
            for key in old.keys() & new
        }
        return [
            *(("added", "", *new[key]) for key in new.keys() - old),
            *(("removed", "", *old[key]) for key in old.keys() - new),
            *(
                ("changed", ",".join(names), *new[key])
                for key, names in changed_columns.items()
                if names
            ),
        ]

    @cached_property
    def link_duplicate_leads(self):
        leads = self._table("raw_leads", "seq")
        adjacency = defaultdict(list)
        for lead in leads:
            email = (lead["email"] or "").strip().lower()
            phone = re.sub("[^0-9]", "", lead["phone"] or "")
            for contact in [email] * ("@" in email) + [phone] * (len(phone) >= 7):
                adjacency[lead["seq"]].append(contact)
                adjacency[contact].append(lead["seq"])
        group_by_node = {}
        for lead in leads:
            stack = [lead["seq"]]
            while stack:
                node = stack.pop()
                if node not in group_by_node:
                    group_by_node[node] = lead["seq"]
                    stack += adjacency[node]
        groups = {lead["seq"]: group_by_node[lead["seq"]] for lead in leads}
        sizes = Counter(groups.values())
        return [(seq, group, sizes[group]) for seq, group in groups.items()]

    @cached_property
    def check_lead_files(self):
        result = []
        for file in self._table("lead_files"):
            status, header, records = parse_csv(file["content"])
            missing = (
                ",".join(name for name in LEAD_COLUMNS if name not in header)
                if status == "ok"
                else None
            )
            result.append(
                (file["file_id"], file["kind"], status, len(records), missing)
            )
        return result

    def _file_records(self, kind):
        """Yield (file_id, records) for each file, with each record as a dict keyed by the file's header."""
        for file in self._table("lead_files", "file_id"):
            _, header, records = parse_csv(
                file["content"] if file["kind"] == kind else None
            )
            padded = (
                [
                    None if text in NULL_VALUES else text
                    for text in record + [""] * len(header)
                ]
                for record in records
            )
            yield file["file_id"], [
                {name: record[header.index(name)] for name in header}
                for record in padded
            ]

    @cached_property
    def scan_raw_leads(self):
        defaults = dict.fromkeys(TEXT_COLUMNS) | {
            "spin": "Legacy Run",
            "scraped_at": "",
        }
        return [
            (file_id, row_no, *pick(defaults | record, TEXT_COLUMNS))
            for file_id, records in self._file_records("raw")
            for row_no, record in enumerate(records, 1)
        ]

    @cached_property
    def scan_scored_leads(self):
        result = []
        for file_id, records in self._file_records("scored"):
            for lead_id, record in enumerate(records):
                fields = defaultdict(
                    str,
                    {"spin": "Legacy Run"}
                    | {k: (v or "").strip() for k, v in record.items()},
                )
                scores = (
                    to_number(fields[name]) or 0.0
                    for name in ("Contact Completeness %", "Lead Score")
                )
                priority = (
                    fields["Priority"]
                    if fields["Priority"] in ("Hot", "Warm")
                    else "Cold"
                )
                text_values = pick(
                    fields,
                    (*LEAD_COLUMNS, "Has Website", "Has Email", "Has Social Media"),
                )
                result.append((file_id, lead_id, *text_values, *scores, priority))
        return result

    @cached_property
    def fill_other_nulls(self):
        result = []
        for file_id, records in self._file_records("raw"):
            for name in {name for record in records for name in record} - set(
                TEXT_COLUMNS
            ):
                values = [record[name] for record in records]
                is_numeric = all(
                    value is None or to_number(value) is not None for value in values
                )
                cells = (
                    (
                        (to_number(value) or 0.0, None)
                        if is_numeric
                        else (None, value or "")
                    )
                    for value in values
                )
                result += [
                    (file_id, row_no, name, *cell)
                    for row_no, cell in enumerate(cells, 1)
                ]
        return result

    @cached_property
    def score_lead_files(self):
        leads = [
            dict(zip(("file_id", "row_no", *TEXT_COLUMNS), row))
            for row in self.scan_raw_leads
        ]
        return [
            (lead["file_id"], lead["row_no"], lead_id, *values)
            for lead_id, lead, values in clean_and_rank(leads)
        ]


BRUTE_FORCE_QUERIES = sorted(
    name for name in vars(BruteForce) if not name.startswith("_")
)


@cache
def brute_force(data_dir):
    return BruteForce(data_dir)
