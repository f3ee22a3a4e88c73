"""DDL schemas for the input tables."""

INPUT_SCHEMAS = {
    "companies": """
        ticker string, company_name string, sector string, total_esg double,
        environmental_score double, social_score double, governance_score double,
        controversy_score double, controversy_assessment string""",
    "news_articles": """
        article_id bigint, company_id string, news_date string, source_name string, url string,
        e boolean, s boolean, g boolean, org_name string, tone double, positive_tone double,
        negative_tone double, polarity double, activity_density double, self_density double,
        word_count double, html string""",
    "report_pages": "file_name string, page_no int, company string, page_text string",
    "report_files": "file_name string, content binary",
    "report_manifest": "file_name string, company string",
    "lexicon": "word string, lemma string, is_stop boolean, is_pronoun boolean",
    "posts": """
        post_id bigint, created_at timestamp_ntz, collected_on date, lang string, full_text string,
        author struct<screen_name: string, user_location: string, followers_count: bigint>""",
    "song_pages": "file_name string, folder string, html string",
    "pages": "page_id bigint, url string, html string",
    "shop_events": "ts timestamp_ntz, customer_no bigint, aisle string",
    "ratings": "user_id bigint, movie_id bigint, title string, rating double, rated_at timestamp_ntz",
    "passengers": """
        passenger_id bigint, survived int, pclass int, passenger_name string, sex string, age double,
        sibsp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "rentals": """
        station_id bigint, ts timestamp_ntz, season int, holiday int, workingday int, weather int,
        temp_c double, atemp_c double, humidity double, windspeed double,
        casual int, registered int, rental_count int""",
    "digit_images": """
        image_id bigint, file_name string, height int, width int, channels int,
        pixels array<smallint>, digit int""",
    "employees": """
        employee_id bigint, last_name string, first_name string, job_title string, title_of_courtesy string,
        birth_date date, hire_date date, reports_to bigint""",
    "product_stock": """
        product_id bigint, product_name string, units_in_stock int, units_on_order int, discontinued boolean""",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": """
        p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
        p_retailprice double""",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
        l_linestatus string, l_shipdate timestamp_ntz""",
}
