"""Edge-case rows added to the sample tables. Omitted columns default to null.

All rows, including the posts, addresses and malformed markup, are synthetic test data.
"""

from datetime import date, datetime
from math import inf, nan

_BASE_POST = {
    "post_id": 1,
    "created_at": datetime(2024, 3, 10, 2, 30, 0, 123456),
    "collected_on": date(2024, 3, 10),
}
_BASE_HOURLY_ROW = {
    "station_id": 9,
    "ts": datetime(2021, 3, 14, 2),
    "holiday": 0,
    "workingday": 1,
    "temp_c": 1.0,
}
_BASE_HOURLY_ROW |= {"humidity": 50.0, "windspeed": 3.0}
_BASE_PASSENGER = {"pclass": 3, "sibsp": 10, "parch": 0}
_BASE_IMAGE = {"file_name": "odd.png", "height": 2, "width": 2, "channels": 1}
_BASE_RATING = {"movie_id": 0, "rated_at": datetime(2022, 12, 31, 23, 59)}

EDGE_CASE_ROWS = {
    "companies": [
        {
            "ticker": "ZA",
            "company_name": "Zed (A+) \\ Co.",
            "total_esg": nan,
            "social_score": inf,
            "sector": "Energy",
        },
        {"ticker": "AZ", "company_name": "Zed (A+) \\ Co.", "controversy_score": 2.5},
        {
            "ticker": "😀😀😀😀😀",
            "company_name": "ÉCLAIR\tÖl 😀",
            "controversy_assessment": "low controversy",
        },
    ],
    "lexicon": [
        {"word": "x", "lemma": "unknown", "is_stop": False, "is_pronoun": False},
        {"word": "shortened", "lemma": "s", "is_stop": False, "is_pronoun": False},
        {"word": "über", "lemma": "über", "is_stop": True, "is_pronoun": False},
    ],
    "report_pages": [
        {
            "file_name": "a.pdf",
            "page_no": 254,
            "company": "zed (a+) \\ co.",
            "page_text": " 12 One - two .\nWe x",
        },
        {
            "file_name": "a.pdf",
            "page_no": 255,
            "page_text": "shortened it! See www.zed.example/a?b=1 , 123456.é",
        },
        {
            "file_name": "a.pdf",
            "page_no": 256,
            "page_text": "New.\n Indented.\r\nZed\x0bend.\n7\n",
        },
        {
            "file_name": "a.pdf",
            "page_no": 256,
            "page_text": "New.\n Indented.\r\nZed\x0bend.\n7\n",
        },
        {"file_name": "a.pdf", "page_no": 900},
        {"file_name": "a.pdf", "page_no": -3, "page_text": "Cover"},
        {
            "file_name": "b.pdf",
            "page_no": 1,
            "company": "éclair_öl _",
            "page_text": "The. ... ?",
        },
        {"file_name": "c.pdf", "page_no": 1, "company": "%", "page_text": ""},
        {"file_name": "d.pdf", "page_no": 1, "company": "z_d%\\%", "page_text": "99"},
        {
            "file_name": "e.pdf",
            "page_no": 1,
            "company": "zed .a+. . co.",
            "page_text": "Nobody's report.",
        },
        {"file_name": "f.pdf", "page_no": 1, "company": ""},
    ],
    "news_articles": [
        {
            "article_id": -1,
            "company_id": "ZA",
            "news_date": "2024-02-29",
            "tone": 0.1,
            "org_name": "",
            "html": "",
        },
        {
            "article_id": -2,
            "company_id": "ZA",
            "news_date": "2024-02-29 23:59:59",
            "tone": -0.1,
            "url": "u%s",
        },
        {
            "article_id": -3,
            "company_id": "ZA",
            "news_date": "2024-03-10 02:30:00",
            "tone": inf,
            "e": True,
        },
        {
            "article_id": -4,
            "company_id": "ZA",
            "news_date": "2023-02-29",
            "html": "<p>Zed wins. We x<b>!</p>",
        },
        {
            "article_id": -5,
            "company_id": "ZA",
            "news_date": "2024-03-20 24:00:00",
            "org_name": "O'Neil %",
        },
        {
            "article_id": -6,
            "company_id": "ZA",
            "news_date": "2024-03-21\n",
            "source_name": "é" * 101,
        },
        {
            "article_id": -7,
            "company_id": "za",
            "news_date": "2024-03-22",
            "html": "<p>Lost.",
            "url": "x" * 40_000,
        },
        {"article_id": -8, "company_id": "AZ", "news_date": "2024-3-1"},
    ],
    "posts": [
        _BASE_POST
        | {
            "lang": "en",
            "full_text": "RT @a1_b: START #x😀 https://t.example/a\nClimate Change",
        },
        _BASE_POST
        | {
            "lang": "en",
            "full_text": "@ #climatechangehoax_ #CLIMATEACTION. R#T  http:// climate change",
        },
        _BASE_POST
        | {"lang": "en", "full_text": "global warming", "author": {"screen_name": "b"}},
        _BASE_POST
        | {
            "lang": "en",
            "full_text": "global warming",
            "author": {"screen_name": "b", "followers_count": 2},
        },
        _BASE_POST | {"lang": "en", "full_text": "global warming"},
        _BASE_POST
        | {
            "lang": "en",
            "full_text": "#global warming",
            "post_id": -5,
            "collected_on": date(2024, 3, 30),
        },
        _BASE_POST | {"lang": "EN", "full_text": "#globalwarming"},
        _BASE_POST | {"lang": "en"},
    ],
    "song_pages": [
        {
            "file_name": "nodot",
            "folder": "lyrics",
            "html": "<p class=ringtone></p><div>ÜBER Straße 4_2 a</div>",
        },
        {
            "file_name": "solo..html",
            "folder": "lyrics",
            "html": "<br class='ringtone'><div> </div>",
        },
        {
            "file_name": "solo.none.html",
            "folder": "lyrics",
            "html": "<div class=ringtones></div><div>no</div>",
        },
        {"file_name": "solo.null.html", "folder": "lyrics"},
        {"file_name": "empty.html", "folder": "listings", "html": ""},
        {
            "file_name": "short.html",
            "folder": "listings",
            "html": "<i class=listalbum-item><a href=.><a href='😀😀/ '>",
        },
    ],
    "pages": [
        {
            "page_id": -1,
            "html": "abc<b>def</b> <unclosed tagged\nbroken> <script>scripted</script> &eacute;",
        },
        {"page_id": -2},
    ],
    "shop_events": [
        {"file_name": "odd.csv", "ts": ts, "customer_no": customer_no, "aisle": aisle}
        for ts, customer_no, aisle in [
            (datetime(2024, 3, 10, 1, 59, 59, 500000), -1, "fruit"),
            (datetime(2024, 3, 10, 2, 30), -1, "dairy"),
            (datetime(2024, 3, 10, 2, 30), -1, "Dairy"),
            (datetime(2024, 3, 10, 2, 30), -1, "dairy"),
            (datetime(2024, 3, 10, 23, 59, 59), -1, ' a;"b"\n'),
            (datetime(2024, 3, 11), -1, "spices"),
            (datetime(2024, 3, 11), None, "drinks"),
            (datetime(2024, 3, 11), -2, None),
            (datetime(2024, 3, 12), -2, ""),
            (None, -2, "fruit"),
        ]
    ],
    "ratings": [
        _BASE_RATING | {"user_id": user_id, "title": title, "rating": rating}
        for user_id, title, rating in [
            (-1, 'Odd, "One"', 0.0),
            (-2, 'Odd, "One"', 0.0),
            (-2, "odd two", 4.0),
            (-3, 'Odd, "One"', 5.0),
            (-3, "odd two", 1.0),
            (-3, "odd two", 2.0),
            (-3, "Odd two", nan),
            (-4, "odd two", 5.5),
            (-4, None, 3.0),
            (-5, "alone", 3.0),
        ]
    ],
    "passengers": [
        _BASE_PASSENGER
        | {
            "passenger_id": -1,
            "survived": 1,
            "age": nan,
            "fare": inf,
            "sex": "Male",
            "embarked": "",
        },
        _BASE_PASSENGER
        | {
            "passenger_id": -2,
            "survived": 0,
            "age": 10.9,
            "fare": 30.99,
            "sex": "female",
        },
        _BASE_PASSENGER | {"passenger_id": -4, "survived": 0, "fare": -0.0},
        _BASE_PASSENGER
        | {
            "passenger_id": -3,
            "survived": 2,
            "age": 1e300,
            "fare": -0.5,
            "passenger_name": 'A, "B"',
        },
    ],
    "rentals": [
        _BASE_HOURLY_ROW | {"season": 7, "rental_count": 5},
        _BASE_HOURLY_ROW | {"season": 7, "rental_count": 5},
        _BASE_HOURLY_ROW
        | {
            "ts": datetime(2021, 1, 1),
            "temp_c": -inf,
            "weather": 9,
            "rental_count": 2000,
            "station_id": 10,
        },
        _BASE_HOURLY_ROW | {"ts": None, "humidity": nan, "casual": 3},
    ],
    "digit_images": [
        _BASE_IMAGE | {"image_id": -1, "pixels": [0, 255, 10, 20], "digit": 11},
        _BASE_IMAGE | {"image_id": -2, "pixels": [0, None, 10, 20]},
        _BASE_IMAGE | {"image_id": -3, "pixels": [0, 256, 10, 20]},
        _BASE_IMAGE | {"image_id": -4, "pixels": [0, -1, 10, 20]},
        _BASE_IMAGE | {"image_id": -5, "pixels": [1] * 8, "channels": 2},
        _BASE_IMAGE | {"image_id": -6, "pixels": [1] * 4, "height": -2, "width": -2},
        _BASE_IMAGE
        | {
            "image_id": -7,
            "pixels": [],
            "height": 2**31 - 1,
            "width": 2**31 - 1,
            "channels": 3,
        },
        _BASE_IMAGE
        | {
            "image_id": -8,
            "pixels": [9, 99, 199],
            "height": 1,
            "width": 1,
            "channels": 3,
            "file_name": "a.PNG",
        },
    ],
    "indicator_sheets": [
        {"sheet": "continents", "country": "Oddland", "continent": "Atlantis"},
        {"sheet": "continents", "country": "Oddland", "continent": "Atlantis"},
        {"sheet": "continents", "country": "Oddland"},
        {"sheet": "continents", "continent": "Nowhere"},
        {
            "sheet": "life_expectancy",
            "country": "Oddland",
            "y1990": 50.0,
            "y1991": nan,
            "y2016": 1.0,
        },
        {"sheet": "life_expectancy", "y1990": 50.0},
        {
            "sheet": "population",
            "country": "Oddland",
            "y1990": 7.0,
            "y1991": 7.0,
            "y2016": 1.0,
        },
        {"sheet": "population", "country": "Oddland", "y1990": 7.0},
        {
            "sheet": "fertility_rate",
            "country": "Oddland",
            "y1990": 2.0,
            "y1991": 2.0,
            "y2016": 1.0,
        },
    ],
    "employees": [
        {
            "employee_id": -1,
            "birth_date": date(1980, 12, 31),
            "hire_date": date(2000, 1, 1),
            "last_name": "😀" * 100,
        },
        {
            "employee_id": -2,
            "reports_to": -99,
            "first_name": " " * 101,
            "birth_date": date(2030, 1, 1),
        },
        {
            "employee_id": -3,
            "reports_to": -2,
            "birth_date": date(2030, 1, 1),
            "hire_date": date(1500, 2, 28),
        },
    ],
    "product_stock": [
        {"product_id": -1},
        {
            "product_id": -2,
            "units_in_stock": -1,
            "units_on_order": 0,
            "product_name": " ",
        },
        {
            "product_id": -3,
            "units_in_stock": 5,
            "units_on_order": 5,
            "discontinued": False,
        },
    ],
    "region": [],
    "nation": [],
    "customer": [
        {"c_custkey": -1, "c_name": "NULL"},
        {"c_custkey": -2, "c_name": "é" * 101, "c_nationkey": 1},
    ],
    "supplier": [
        {"s_suppkey": -2, "s_name": ' a,"b"\r\n', "s_acctbal": nan},
        {"s_suppkey": -3, "s_nationkey": 99},
    ],
    "part": [
        {"p_partkey": -1, "p_retailprice": nan, "p_name": ""},
        {"p_partkey": -2, "p_retailprice": inf, "p_type": "promo"},
        *[
            {"p_partkey": -10 - n, "p_retailprice": 919.745, "p_name": "unsold"}
            for n in range(8)
        ],
    ],
    "orders": [
        {
            "o_orderkey": -1,
            "o_custkey": -1,
            "o_totalprice": inf,
            "o_orderdate": datetime(2000, 1, 1, 0, 0, 1),
        },
        {"o_orderkey": -2, "o_custkey": -2},
        {"o_orderkey": -3, "o_custkey": -9},
        {"o_orderkey": -4},
    ],
    "lineitem": [
        {
            "l_orderkey": -1,
            "l_suppkey": -2,
            "l_discount": 2.0,
            "l_partkey": -1,
            "l_quantity": 1.0,
        },
        {
            "l_orderkey": -1,
            "l_suppkey": -7,
            "l_discount": nan,
            "l_linenumber": 2**31 - 1,
        },
        {
            "l_orderkey": -1,
            "l_linenumber": 1,
            "l_returnflag": "r",
            "l_shipdate": datetime(1999, 12, 31, 23),
        },
        {
            "l_orderkey": -1,
            "l_linenumber": 1,
            "l_returnflag": "",
            "l_shipdate": datetime(2000, 1, 1),
        },
        {"l_orderkey": -2, "l_partkey": 1, "l_quantity": inf},
        {"l_orderkey": -9, "l_partkey": -99},
    ],
}
