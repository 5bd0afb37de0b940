"""Small edge-case input tables for tests. All data is synthetic, and much of it is intentionally malformed."""

import json
import re
from datetime import datetime, timedelta

from tests.support import NOON

NBSP = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
BOM = "\N{BYTE ORDER MARK}"
PHONE_ICON, PIN_ICON = chr(0xE0B0), chr(0xE0C8)

# 02:30 on this date falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5, 999999)
GYM_RUN = "gym in velmora (2024-05-01 12:00)"


def add_sequential_ids(id_column, records, start=1, step=1):
    return [
        {id_column: start + index * step, **record}
        for index, record in enumerate(records)
    ]


def job(business_type, country, max_cities=None, started_at=NOON):
    return dict(
        business_type=business_type,
        country=country,
        max_cities=max_cities,
        started_at=started_at,
    )


def city_table(
    names, header="<th>Rank</th><th>City</th>", attributes='class="wikitable sortable"'
):
    rows = "".join(
        f'<tr><td>{rank}</td><td><a href="#">{name}</a></td></tr>'
        for rank, name in enumerate(names)
    )
    return f"<table {attributes}><tr>{header}</tr>{rows}</table>"


def api_response(request, body, kind="parse", status=200):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return dict(
        request_kind=kind, request=request, status=status, body=text, fetched_at=NOON
    )


def article_response(request, html, **fields):
    return api_response(request, {"parse": {"text": {"*": html}}}, **fields)


def feed(*places):
    cards = "".join(
        f'<div><a href="/place/{place}?u=0&amp;hl=en">{place}</a></div>'
        for place in places
    )
    return f'<div id="app"><div role="feed">{cards}</div><a href="/place/outside">x</a></div>'


def search_page(job_id, business_type, city, html):
    url = f"https://maps.test/maps/search/{business_type}+in+{city.replace(' ', '+')}?hl=en&gl=in"
    return dict(
        job_id=job_id, city=city, url=url, status=200, html=html, fetched_at=NOON
    )


def listing(name, phone="", website=None):
    link = (
        ""
        if website is None
        else f'<a href="{website}" data-item-id="authority">site</a>'
    )
    return f'<title>{name} - Google Maps</title><h1>{name}</h1><button data-item-id="phone:main">{phone}</button>{link}'


def listing_page(place, html, attempt=1, final_url=None):
    return dict(
        url=f"/place/{place}?u=0",
        final_url=final_url,
        attempt=attempt,
        html=html,
        fetched_at=NOON,
    )


def site_page(url, html, minutes=0, status=200):
    return dict(
        url=url, status=status, html=html, fetched_at=NOON + timedelta(minutes=minutes)
    )


def lead(business_name, spin="R1", **fields):
    return dict(business_name=business_name, spin=spin, **fields)


def event(run_id, event_seq, event_type, seconds=None, **fields):
    timestamp = NOON + timedelta(
        seconds=event_seq % 1000 if seconds is None else seconds
    )
    return (
        dict(run_id=run_id, event_seq=event_seq, ts=timestamp, event_type=event_type)
        | fields
    )


CITIES = ["Alton", "Bel Air", "São Rio", "Dunmore", "Eastby", "Farrow"]

SCRAPE_JOBS = [
    job("gym", "velmora", 4),
    job(f" gym{NBSP}", "\tvelmora\n", 2, NOON + timedelta(seconds=30)),
    job("Café", "CÔTE D'ARVEL-sur mer", None, DST_GAP_TIMESTAMP),
    job("100% %s spa", "atlantis", 200),
    job(None, None, 0),
    job("bar", EM_SPACE),
    job("bar", "velmora", 0),
    job("bar", "velmora", 201),
    job("bar", "ǆ ßa 2nd 本land", 1),
]

CITY_RESPONSES = [
    article_response(
        "List_of_cities_in_Velmora_by_population",
        city_table(["Old A", "Old B", "Old C", "Old D", "Old E"]),
    ),
    article_response(
        "List_of_cities_in_Velmora_by_population", city_table(CITIES), status=None
    ),
    article_response(
        "List_of_cities_and_towns_in_Velmora",
        city_table(CITIES[:4]) + city_table(CITIES[2:]),
    ),
    article_response(
        "List_of_largest_cities_in_Velmora",
        city_table(
            CITIES[::-1], attributes='class="notwikitable" data-class="wikitable"'
        )
        + f"<!-- {city_table(CITIES[::-1])} -->"
        + city_table(
            ["Ur", "2020", "Statesboro", "x" * 40, *CITIES, "Alton", "alton"],
            attributes="CLASS=wikitable",
        )
        + city_table(CITIES[::-1]),
    ),
    article_response(
        "Towns of Arvel",
        "<TABLE class='a\twikitable'><tr><th>No</th><th>Seat</th><th>Local <b>NAME</b></th></tr><tr></tr>"
        "<tr><td>1</td><td><a>Wrong</a></td><td> <a href=x title='a > b'><b>Sa</b> <i>int</i>&#160;Ives</a></td></tr>"
        "<tr><td>2</td><th><a>Short &amp; Row</a><a>Second</a></th></tr><tr><td><a>One Cell</a></td></tr>"
        "<tr><td>4</td><td><a>Unused</a></td><td>No link</td></tr><tr><td><a><img src=x></a></td></tr>"
        '<tr><td><table class="wikitable"><tr><td>in</td><td><a>Nested</a></td></tr></table></td><td>after</td></tr>'
        "<tr><td></td><td></td><td><a>O&#x27;Hara<!-- x -->ville</a></td></tr>"
        "<tr><td>1 < 2</td><td></td><td><a>🏠🏠🏠</a></td></tr></TABLE>",
    ),
    article_response("No header", city_table(CITIES, header="")),
    article_response("Empty", ""),
    article_response(
        "Entity in the class",
        city_table(CITIES, attributes='class="wikitable&#32;sortable"'),
    ),
    article_response(
        "No end tags",
        "<div>"
        + re.sub("</t[a-z]+>", "", city_table(CITIES))
        + "</div><tr><td><a>Outside</a>",
    ),
    api_response("Null error", {"error": None, "parse": {"text": {"*": "x"}}}),
    api_response("Number", {"parse": {"text": {"*": 5}}}),
    api_response("Object", {"parse": {"text": {"*": {"a": "b"}}}}),
    api_response("Flat", {"parse": "text", "Error": 1}),
    api_response(
        "Repeated key", '{"parse": {"title": 1, "title": 2, "text": {"*": "x"}}}'
    ),
    api_response("Padded", ' \n{"parse": {"text": {"*": "x"}}}\n '),
    api_response("Trailing", '{"parse": {"text": {"*": "x"}}} extra'),
    api_response("Two", '{"parse": {"text": {"*": "x"}}},{}'),
    api_response("Closing", '{"parse": {"text": {"*": "x"}}}]'),
    api_response("Cut", '{"parse": {"text": {"*": "x"}}'),
    api_response("Single quotes", "{'parse': {'text': {'*': 'x'}}}"),
    api_response("Array", [{"parse": {"text": {"*": "x"}}}]),
    api_response("Null", "null"),
    api_response("No body", None),
    api_response(
        "list of cities in CÔTE D'ARVEL-sur mer by population",
        {
            "query": {
                "search": [
                    {"title": ""},
                    {"title": 7},
                    None,
                    {"title": "Empty"},
                    {"title": "Towns of Arvel"},
                ]
            }
        },
        "search",
    ),
    api_response(
        "list of cities in atlantis by population",
        {
            "query": {
                "search": [
                    "No header",
                    *[{"title": ' Löst "🏠" '}] * 4,
                    {"title": "No header"},
                ]
            }
        },
        "search",
    ),
    api_response("not an array", {"query": {"search": {"title": "x"}}}, "search"),
    api_response("refused", {"query": {"search": [{"title": "x"}]}}, "search", 429),
]

SEARCH_PAGES = [
    search_page(1, "gym", "Alton", feed("stale")),
    search_page(
        1,
        "gym",
        "Alton",
        feed("iron", "wall", "iron", "lost", "blank", "late", "unnamed"),
    ),
    search_page(1, "gym", "Alton", None),
    search_page(
        1,
        "gym",
        "Bel Air",
        '<script>x = \'<div role="feed"><a href="/place/script">\'</script><div role="Feed"></div>'
        '<div data-role="feed" title=\'<div role="feed">\'></div><DIV class=list ROLE = feed><!-- </div> -->'
        "<div><div><A\nHREF='/place/branch?u=0'></A></div></div><a data-href=\"/place/no\" href=/place/odd?u=0>x</a>"
        '<a href="/go?a=1&amp;to=/place/z"></a><a href="/PLACE/up"></a><a name="top"></a><a href></a></DIV>'
        + feed("second"),
    ),
    search_page(
        1,
        "gym",
        "São Rio",
        "<h1>Before you continue 🏠</h1><!-- <div role=feed></div> -->",
    ),
    search_page(1, "gym", "Dunmore", feed()),
    search_page(2, "gym", "Alton", feed("iron", "title", "design", "moved")),
    search_page(
        3,
        "Café",
        "One Cell",
        '<div role="feed"><div><a href="/place/iron?u=0">never closed</a>',
    ),
    search_page(99, "gym", " 🏠-a_b ", ""),
    search_page(
        97,
        "inn",
        "Alton",
        '<main><div role="f&#101;ed"><a href="/place/in"></main><a href="/place/out">',
    ),
]

LISTING_PAGES = [
    listing_page("iron", listing("Second Try"), attempt=2),
    listing_page("iron", None),
    listing_page(
        "iron", listing("Iron Gym", "555-0101", "https://iron.test/?a=1&amp;b=2")
    ),
    listing_page("iron", listing("Later Copy")),
    listing_page("branch", listing("Iron Gym", "555-0102")),
    listing_page("wall", listing("Verify it&#39;s you")),
    listing_page("wall", listing("Behind The Wall"), attempt=2),
    listing_page("blank", ""),
    listing_page("late", listing("Third Try"), attempt=3),
    listing_page(
        "unnamed",
        '<button data-item-id="address">1 Main St</button><a data-item-id=authority>none</a>',
    ),
    listing_page(
        "odd",
        f"<!-- <h1>Hidden</h1> --><style>h1 > a {{}}</style><H1 title='>'> <span>{PIN_ICON}</span>Caf&eacute;<br/>"
        "&amp;lt; &starf;&#150;&#x1F3E0;&nosuch;<script>'</h1>'</script>&nbsp;</H1><h1>Other</h1>"
        '<button data-item-id="address-edit">no</button><button data-item-id="PHONE">no</button>'
        f"<button data-item-id=send-to-phone>{PHONE_ICON}\n555\n0101</button>"
        "<div data-item-id='address'>no</div><button data-item-id='address'>2 High St<BR>Flat\t3</button>"
        '<a data-item-id="authority" href=" https://iron.test/ ">x</a>',
    ),
    listing_page(
        "title", "<TITLE> Only - Title - Google Maps - Google </TITLE><h1> </h1>"
    ),
    listing_page("design", "<h1>Design Interiors</h1>"),
    listing_page("moved", listing("Moved"), final_url="https://CONSENT.Google.test/x"),
    listing_page(
        "nested",
        '<button data-item-id="&#97;ddress">1 <button>x</button> Road</button>',
    ),
    listing_page("old entities", "<h1>Fish &ampChips &copy2024</h1>"),
    listing_page("unclosed", "<div><h1>Iron Gym</div><p>Sign in</p>"),
]

SITE_PAGES = [
    site_page("https://iron.test/?a=1&b=2", "old@iron.test", minutes=1),
    site_page(
        "https://iron.test/?a=1&b=2",
        "<title>\nIron &ndash; Gym </title>a@EXAMPLE.com logo@2x.PNG Sales@shop.test sales@shop.test Sales@shop.test"
        '<!-- <a href="instagram.com/old"> --><a href="instagram.com/one"><a href=instagram.com/two?r=facebook.com>'
        '<a href=\'facebook&#46;com/three?a&amp;b\'><a href="LinkedIn.com/four"><abbr href="linkedin.com/no">',
        minutes=1,
        status=404,
    ),
    site_page("https://iron.test/?a=1&b=2", "older@iron.test"),
    site_page("https://iron.test/?a=1&b=2", None, minutes=9),
    site_page(
        "http://IRON.test:8080/?a=1?b=2",
        "a@b.cc@d.ee @@ x@y x@y.z1 a@b.co.1+c@d.org me&#64;x.test " + "a" * 3000,
    ),
    site_page("http://iron.test/?a=1?b=2", "") | {"fetched_at": DST_GAP_TIMESTAMP},
    site_page(
        "no-scheme.test", '<a href="/wiki/Nowhere"><a href="https://guide.test/wiki/C">'
    ),
    site_page("", "nobody@blank.test"),
    site_page("https://down.test/", None),
    site_page(
        "https://guide.test/",
        '<a href="/wiki/A#top"><a href="/wiki/A#top"><a href="//guide.test/wiki/B"><a href="wiki/x/wiki/y">'
        '<a href="/wiki/File:x"><a href="/wiki/file:x"><a href="#/wiki/self"><a href="/#/wiki/home">',
    ),
    site_page("http://guide.test:81?q", '<a href="/wiki/Port">'),
    site_page(
        "https://guide.test/wiki/A",
        '<title>A</title><a href="/wiki/D"><a href="/wiki/A">',
    ),
    site_page("https://guide.test/wiki/B", '<a href="/wiki/D"><a href="/wiki/Down">'),
    site_page("https://guide.test/wiki/D", '<a href="/wiki/A"><a href="/wiki/E">'),
    site_page("https://guide.test/wiki/Down", None),
    site_page("https://guide.test/wiki/Island", '<a href="/wiki/Lost">'),
]

CITY_LEDGER = [
    *(dict(job_id=1, city=city) for city in (f"Alton{NBSP}", "Alton", "bel air")),
    *(
        dict(job_id=job_id, city=city)
        for job_id, city in [(3, None), (4, "atlantis"), (7, " "), (98, "X")]
    ),
]

_BEL_AIR_DONE = dict(
    city=" Bel Air ", city_index=2, total_cities=2, city_leads_count=4, total_leads=9
)

RUN_EVENTS = [
    event(1, 1, "run_start"),
    event(1, 2, "city_start", city=" Bel Air ", city_index=2, total_cities=3),
    event(1, 3, "businesses_found", total_businesses=7),
    event(1, 4, "business_progress", business_index=2),
    *[event(1, 5, "city_done", 7.25, **_BEL_AIR_DONE)] * 3,
    event(
        1,
        70_000,
        "city_done",
        city="Alton",
        city_index=29,
        total_cities=100,
        city_leads_count=4,
    ),
    event(1, 140_001, "stop_requested"),
    event(1, 2**40, "run_cancelled", 3726.9),
    event(2, -1, "run_error", 0.5, message="made-up failure\nsecond line"),
    event(2, 1, "heartbeat", message="ignored"),
    event(2, 2, "run_error"),
    event(2, 3, "run_done", 60.5, total_leads=12),
    event(2, 4, "city_start"),
    event(3, 1, "city_start", city_index=-5, total_cities=0)
    | {"ts": DST_GAP_TIMESTAMP},
    event(3, 2, "run_done") | {"ts": DST_GAP_TIMESTAMP + timedelta(minutes=40)},
    event(5, 1, "city_start", 50, city_index=1),
    event(5, 2, "city_done", 40, city_index=1, total_leads=3),
    event(5, 3, "run_error", 30),
    event(97, 1, "city_done", total_leads=5, city_leads_count=2),
    *(
        event(97, seq, "log", message=None if seq == 50 else f" line {seq} ")
        for seq in range(2, 110)
    ),
]

_ALL_SOCIALS = dict(instagram="i", facebook="f", linkedin="l")

RAW_LEADS = [
    lead(
        "Alpha Gym",
        phone="555-0101",
        website="alpha.test",
        email="a@alpha.test",
        **_ALL_SOCIALS,
    ),
    lead(f"{EM_SPACE}Alpha Gym\r\n", phone="555-0102"),
    lead("Beta Spa", phone="555-0103", email="a@alpha.test"),
    lead("Gamma Cafe", phone="555-0103", city="Alton"),
    lead("Delta Deli", phone="555-0101", email="d@delta.test"),
    lead("Echo Bar", email="d@delta.test"),
    lead(None, phone="555-0107"),
    lead("Foxtrot Inn", phone="555-0107"),
    lead(
        "Alpha Gym",
        "R2",
        phone="(555) 0101",
        email=" A@ALPHA.test",
        instagram="i",
        city="Alton",
    ),
    lead(
        "alpha gym", phone="0", website="None", email="nan", city="0.0", country="None"
    ),
    lead(
        "Golf Club",
        " R1",
        phone=" 0 ",
        website=" https://iron.test/?a=1&b=2\t",
        facebook="own",
        city="Alton",
    ),
    lead(
        "Gamma Cafe",
        "R2",
        website="https://down.test/",
        city=" Alton",
        country="velmora",
    ),
    lead("", "only nameless"),
    lead("nan", None, phone="123456", email="no-at-sign"),
    lead("nan", "", phone="123456", email="no-at-sign"),
    lead(
        '#Say "hi", \\ back\\',
        "nan",
        address="two\nlines\r\nand\ra return",
        phone="007",
        email='""',
        city="本店🏠",
    ),
    lead("～ Wide", "～"),
    lead("🏠 House", "🏠", address="x" * 2000),
    lead("Iron Gym", GYM_RUN, phone="stored"),
    lead("Iron Gym", GYM_RUN, phone="stored again"),
    lead("Left Over", GYM_RUN),
    lead("Only - Title", f"{GYM_RUN} ", phone="beats the harvest"),
]

INCOMING_LEADS = [
    dict(seq=seq, job_id=job_id, business_name=name, phone=phone)
    for seq, job_id, name, phone in [
        (9, 1, "Iron Gym", "1"),
        (9, 1, "Iron Gym", "1"),
        (8, 2, "Iron Gym", "2"),
        (7, 2, " Iron Gym", "3"),
        (1, 1, None, "2"),
        (2, 2, "", "5"),
        (3, 2, "Shares A Phone", "5"),
        (4, 3, "Bistro One", None),
        (5, None, "No Job", None),
        (5, None, "No Job", None),
        (6, 5, "Refused Job", None),
        (10, 99, "Unknown Job", None),
    ]
]

SAVED_LEADS = [
    lead(name, spin, scraped_at=scraped_at, email=email, website=website)
    | dict(lead_score=score, contact_completeness=completeness, priority=priority)
    for name, spin, scraped_at, score, completeness, priority, email, website in [
        (
            "Bistro One",
            "R1",
            "2024-02-01 09:00:00",
            "40",
            "25.5",
            "Warm",
            "B@x.test",
            "HTTP://a.test",
        ),
        (
            "bistro one",
            " R1 ",
            "2024-11-30T23:59",
            "6.9e1",
            " 50 ",
            f"{NBSP}Warm",
            "b@x.test",
            "shop.test",
        ),
        ("Bistro One", "r1", "2024-12-01", "69.5", "62,5", "warm", None, "nan"),
        (
            "CAFÉ {company} \\1 $1 %s",
            None,
            None,
            "+50",
            ".5",
            "Warm",
            " ",
            "httpſ://x.test",
        ),
        (
            "The North\nGrill",
            "",
            "05/06/2024",
            "20.5",
            "5.",
            "Hot",
            "z@x.test",
            " https://b.test ",
        ),
        (
            'São "Gym", (north',
            "nan",
            "2024-06-01",
            "1d",
            "NaN",
            "Urgent",
            "É@x.test",
            "",
        ),
        (None, "Legacy Run", "", "85%", "-0", None, "🏠@x.test", None),
        (" ", "R2", "2024-06-01", "-5.25", "1e400", "Cold", "～@x.test", None),
        ("Iron Gym", "R2", "2024-06-01", "١٢", "Infinity", "Hot", None, None),
        ("nan", "R2", "2024-06-01", "1234567.8125", "0x10", "Hot", None, "www.x.test"),
    ]
]

_HEADER = "business_name,phone,email,spin"
_MESSY_HEADER = '"phone",business_name,phone,rating,note,none,,rating'

LEAD_FILES = [
    dict(file_path=f"drop/{index}.csv", kind=kind, content=content)
    for index, (kind, content) in enumerate(
        [
            (
                "raw",
                f'{BOM}{_HEADER}\r\n"A, ""B""\r\nC",007,NA,R1\r\n\r\n\nShort\n \n""\nsay "hi,"x"y"z," NA",\\\n',
            ),
            ("raw", f"\n\n{_MESSY_HEADER}\n1,Legacy,2, 4.5 ,7\n2,Two,,n/a, x ,,1e2,z"),
            ("raw", "business_name,rating,Lead Score\nLegacy,1d,99\nThree,,\n"),
            ("raw", f'{_HEADER}\nCut,"555\n'),
            ("raw", f'{_HEADER}\nCut,"555""'),
            ("raw", f"{_HEADER}\nLong,1,2,3,\n"),
            ("raw", f'{BOM}"never closed'),
            ("raw", f"{_HEADER}\n\n"),
            ("raw", BOM),
            ("raw", ""),
            ("raw", None),
            (
                "scored",
                "Lead Score,business_name,Priority,Has Email\n 7e1 , A , Hot , Yes \n85%,None,hot\n",
            ),
            (
                "scored",
                'spin,Contact Completeness %,lead_score\n,"62,5",9\n R1 ,50,9\n',
            ),
        ]
    )
]

LEAD_REQUESTS = [
    dict(opened_position=0),
    dict(opened_position=0, page=99, page_size=3),
    dict(
        opened_position=-1,
        search_term=f" BISTRO{NBSP}",
        sort_by="business_name",
        sort_order="ASC",
    ),
    dict(opened_position=10**12, search_term="(north", page=2**31 - 1, page_size=500),
    dict(opened_position=9, search_term="^the .*grill$|caf.", sort_by="city"),
    dict(search_term="^$", sort_by="email", page=2, page_size=4),
    dict(search_term="+999-"),
    dict(search_term="SÃO", priority="ALL", spin="all"),
    dict(
        search_term=" ",
        priority="",
        start_date="",
        end_date="",
        sort_by="priority",
        sort_order="up",
    ),
    dict(priority="WARM", spin="r1"),
    dict(priority=" warm"),
    dict(min_score=0.0, max_score=0.0, sort_by="contact_completeness"),
    dict(min_score=80.0, max_score=20.0),
    dict(start_date="2024-06-01", sort_order="asc"),
    dict(end_date="2024-02-01"),
    dict(min_score=-0.5, opened_position=3),
    dict(max_score=float("nan")),
    dict(page=0),
    dict(page_size=501, search_term="gym"),
]

TABLES = {
    "scrape_jobs": add_sequential_ids("job_id", SCRAPE_JOBS),
    "city_responses": add_sequential_ids("response_id", CITY_RESPONSES)[::-1],
    "search_pages": add_sequential_ids("page_id", SEARCH_PAGES)[::-1],
    "listing_pages": add_sequential_ids("page_id", LISTING_PAGES)[::-1],
    "site_pages": add_sequential_ids("page_id", SITE_PAGES),
    "city_ledger": CITY_LEDGER,
    "run_events": RUN_EVENTS[::-1],
    "raw_leads": add_sequential_ids("seq", RAW_LEADS, start=-(2**62), step=2**58)[::-1],
    "incoming_leads": INCOMING_LEADS,
    "saved_leads": add_sequential_ids("seq", SAVED_LEADS, start=-3, step=7)[::-1],
    "lead_files": add_sequential_ids("file_id", LEAD_FILES),
    "lead_requests": add_sequential_ids("request_id", LEAD_REQUESTS),
}
