import pytest

from emberline.plans import clickstream as cs
from tests.oracle import assert_matches_sql

ORACLES = {
    "hot_categories_top10": (cs.hot_categories_top10, cs.HOT_CATEGORIES_TOP10_SQL),
    "hot_category_top_sessions": (cs.hot_category_top_sessions, cs.HOT_CATEGORY_TOP_SESSIONS_SQL),
    "page_flow_conversion": (cs.page_flow_conversion, cs.PAGE_FLOW_CONVERSION_SQL),
    "page_transition_counts": (cs.page_transition_counts, cs.PAGE_TRANSITION_COUNTS_SQL),
    "city_top_categories": (cs.city_top_categories_report, cs.CITY_TOP_CATEGORIES_SQL),
    "session_summary": (cs.session_summary_report, cs.SESSION_SUMMARY_SQL),
    "daily_category_funnel": (cs.daily_category_funnel_report, cs.DAILY_CATEGORY_FUNNEL_SQL),
    "category_action_cogroup": (cs.category_action_cogroup_report, cs.CATEGORY_ACTION_COGROUP_SQL),
    "session_page_sequences": (cs.session_page_sequences_report, cs.SESSION_PAGE_SEQUENCES_SQL),
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_odd_rows_match_sql(spark, odd, name):
    job, sql = ORACLES[name]
    assert_matches_sql(job(spark, odd), odd, sql)


def _actions(spark, rows):
    base = dict(date="2026-03-02", user_id=1, session_id="s", page_id=1,
                action_time="2026-03-02 00:00:00", search_keyword="null",
                click_category_id=-1, click_product_id=-1, order_category_ids="null",
                order_product_ids="null", pay_category_ids="null", pay_product_ids="null",
                city_id=1)
    full = [{**base, **r} for r in rows]
    schema = ("date string, user_id bigint, session_id string, page_id bigint, action_time string, "
              "search_keyword string, click_category_id bigint, click_product_id bigint, "
              "order_category_ids string, order_product_ids string, pay_category_ids string, "
              "pay_product_ids string, city_id bigint")
    return spark.createDataFrame([tuple(r[c] for c in cs.ACTION_COLUMNS) for r in full], schema)


def test_hot_categories_precedence_and_repeats(spark):
    df = _actions(spark, [
        {"click_category_id": 1}, {"click_category_id": 2},
        {"order_category_ids": "2, 2,3,x"}, {"pay_category_ids": "3"},
        # a click row that also carries lists counts only as a click
        {"click_category_id": 5, "order_category_ids": "5", "pay_category_ids": "5"},
    ])
    got = {r.category_id: (r.clicks, r.orders, r.pays, r.rank) for r in cs.hot_categories(df).collect()}
    assert got == {2: (1, 2, 0, 1), 1: (1, 0, 0, 2), 5: (1, 0, 0, 3), 3: (0, 1, 1, 4)}


def test_page_conversion_example(spark):
    rows = []
    for s, pages in (("a", [1, 2, 3]), ("b", [1, 8, 2]), ("c", [1])):
        for i, p in enumerate(pages):
            rows.append({"session_id": s, "page_id": p, "action_time": f"2026-03-02 00:00:0{i}"})
    got = {(r.from_page, r.to_page): r.rate for r in cs.page_conversion(_actions(spark, rows)).collect()}
    assert got == {(1, 2): pytest.approx(1 / 3), (2, 3): pytest.approx(1 / 2)}


def test_search_keywords_ignore_case_and_blanks(spark):
    df = _actions(spark, [{"search_keyword": " Tek"}, {"search_keyword": "tek\t"},
                          {"search_keyword": "TEK"}, {"search_keyword": "   "},
                          {"search_keyword": "Café"}, {"search_keyword": "café"}])
    got = {r.keyword: r.searches for r in cs.search_keyword_counts(df).collect()}
    assert got == {"tek": 3, "café": 2}


def test_keyword_tokens_positions(spark):
    df = _actions(spark, [{"search_keyword": "  red  shoes "}, {"search_keyword": " "}])
    got = [(r.pos, r.token) for r in cs.keyword_tokens(df).orderBy("pos").collect()]
    assert got == [(0, "red"), (1, "shoes")]
