"""Test models against baselines on held-out data, for label leakage, and on edge-case rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quitanda import Marketplace, Rules
from quitanda.functions.business import is_open
from quitanda.models import recommendations
from quitanda.models.delivery import (
    open_order_risk,
    predict_late_delivery,
    predict_lead_time,
)
from quitanda.models.dissatisfaction import predict_bad_review
from quitanda.models.forecast import forecast_daily_orders
from quitanda.models.freight import freight_cost_model
from quitanda.models.recommendations import recommend_products
from quitanda.models.segments import customer_segments
from quitanda.models.topics import complaint_topics
from quitanda.operators import codes
from quitanda.schemas import (
    CUSTOMERS,
    DELIVERED_AT,
    ITEMS,
    ORDER_STEPS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
)
from quitanda.session import settings
from quitanda.statements import load_statement
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_same_rows,
    recording,
    collect_rows,
    sample_folder,
    fetch_sql_rows,
    write_tables,
)

SAMPLE_FOLDER = sample_folder("sf0.01")
KNOWN_LEAD_TIME_SQL = (
    f"({load_statement('delivered_table')}) WHERE lead_time_dias IS NOT NULL"
)
SCORING_SET_SQL = f"{KNOWN_LEAD_TIME_SQL} AND {PURCHASED_AT} >= '2018-05-01'"


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def with_transformed_table(
    spark, folder: str, table_name: str, transform
) -> Marketplace:
    raw = Marketplace.from_parquet(spark, folder).raw
    return Marketplace({**raw, table_name: transform(raw[table_name])})


def test_late_delivery_risk_ranks_held_out_orders(spark):
    result = predict_late_delivery(spark, sample_folder("sf0.1")).toPandas()
    assert area_under_roc(result.is_late, result.late_probability) > 0.75
    assert result.late_probability.mean() == pytest.approx(
        result.is_late.mean(), rel=0.3
    )


def test_lead_time_beats_historical_median_baseline(spark):
    result = predict_lead_time(spark, SAMPLE_FOLDER).toPandas()
    median_sql = f"SELECT median(lead_time_dias) FROM {KNOWN_LEAD_TIME_SQL} AND {PURCHASED_AT} < '2018-05-01'"
    ((median,),) = fetch_sql_rows(SAMPLE_FOLDER, median_sql)
    mae = (result.lead_time_dias - result.predicted_days).abs().mean()
    assert mae < 0.9 * (result.lead_time_dias - median).abs().mean()


@pytest.mark.parametrize(
    "model, outcome, highest",
    [
        (predict_late_delivery, "entregue_atrasado AS is_late", 1),
        (predict_lead_time, "lead_time_dias", 40),
    ],
)
def test_edge_case_orders_are_scored_without_label_leakage(
    spark, odd_folder, model, outcome, highest
):
    result = model(spark, odd_folder)
    prediction_col = result.columns[-1]
    labels_sql = f"SELECT order_id, {outcome} FROM {SCORING_SET_SQL}"
    assert_matches_sql(result.drop(prediction_col), odd_folder, labels_sql)
    predictions = dict(collect_rows(result.select("order_id", prediction_col)))
    assert all(0 <= value <= highest for value in predictions.values())

    def shift_outcome_dates(orders):
        is_scored = F.col(PURCHASED_AT) >= "2018-05"
        year = F.when(is_scored, "2022").otherwise("2018")
        return orders.withColumns(
            {s: F.regexp_replace(s, "^2018", year) for s in ORDER_STEPS[1:]}
        )

    with settings(spark, LARGE_DATA_CONF):
        rescored = model(
            spark,
            with_transformed_table(spark, odd_folder, ORDERS, shift_outcome_dates),
        )
        assert dict(
            collect_rows(rescored.select("order_id", prediction_col))
        ) == pytest.approx(predictions, 1e-4)


def test_open_order_risk_predicts_late_deliveries(spark):
    is_recent = (F.col(PURCHASED_AT) >= "2018-05") & (
        F.col("order_status") == "delivered"
    )
    status = F.when(is_recent, "shipped").otherwise(F.col("order_status"))
    delivered_at = F.col(DELIVERED_AT)
    masked_cols = {
        "order_status": status,
        DELIVERED_AT: F.when(is_recent, None).otherwise(delivered_at),
    }
    market = with_transformed_table(
        spark, SAMPLE_FOLDER, ORDERS, lambda orders: orders.withColumns(masked_cols)
    )
    risks = (
        open_order_risk(spark, market).toPandas().set_index("order_id").late_probability
    )
    labels = fetch_sql_rows(
        SAMPLE_FOLDER, f"SELECT order_id, entregue_atrasado FROM {SCORING_SET_SQL}"
    )
    was_late = pd.Series(dict(labels))
    assert risks.index.is_unique and risks.between(0, 1).all()
    assert area_under_roc(was_late, risks[was_late.index]) > 0.7
    delivered_rows = collect_rows(
        market.orders.where(is_open(market.rules) & delivered_at.isNotNull())
    )
    assert delivered_rows and not {row[0] for row in delivered_rows} & set(risks.index)


def test_review_text_predicts_held_out_bad_reviews(spark):
    result = predict_bad_review(spark, SAMPLE_FOLDER).toPandas()
    assert area_under_roc(result.is_bad, result.bad_probability) > 0.9


def write_review_dataset(tmp_path, reviews: list[tuple[int, str, str]]) -> str:
    """Write synthetic reviews from (score, message, month) tuples, using list indices as IDs."""
    rows = [
        (str(index), None, score, None, message, f"{month}-01 00:00:00", None)
        for index, (score, message, month) in enumerate(reviews)
    ]
    return write_tables(tmp_path, {REVIEWS: rows})


def test_review_risk_uses_full_message_and_only_training_vocabulary(spark, tmp_path):
    holdout = [
        (1, "inédito"),
        (1, "inédito"),
        (5, ""),
        (5, "bla " * 5000 + "PÉSSIMO"),
        (1, "otimo"),
    ]
    training = [(1, "péssimo"), (5, "ótimo")] * 10
    reviews = [(*r, "2018-05") for r in holdout] + [(*r, "2018-04") for r in training]
    rows = sorted(
        collect_rows(predict_bad_review(spark, write_review_dataset(tmp_path, reviews)))
    )
    unseen, unseen_repeat, empty, long_negative, positive = (row[-1] for row in rows)
    assert unseen == unseen_repeat == empty
    assert positive < 0.1 < empty < 0.9 < long_negative


@pytest.mark.parametrize(
    "earlier, risk", [([], 0), ([(1, "ruim")] * 2, 1), ([(1, ""), (5, "")], 0.5)]
)
def test_review_risk_falls_back_to_base_rate_without_training_signal(
    spark, tmp_path, earlier, risk
):
    folder = write_review_dataset(
        tmp_path, [(4, "ruim", "2018-06"), *((*r, "2018-01") for r in earlier)]
    )
    assert collect_rows(predict_bad_review(spark, folder)) == [("0", None, False, risk)]


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    topics = [
        "correio rastreio extravio carteiro",
        "tela trincada vidro risco",
        "boleto juros taxa multa",
    ]
    rng = np.random.default_rng(0)
    texts = [
        " de ".join(rng.choice(topics[n % 3].split(), 3, replace=False))
        for n in range(150)
    ]
    reviews = [
        (1, text, "2018-01") for text in (*texts, "", "que 😡", "Sem comentário")
    ]
    result = complaint_topics(spark, write_review_dataset(tmp_path, reviews), topics=3)
    rows = {int(row.review_id): row for row in result.collect()}
    assert len({(n % 3, rows[n].topic) for n in range(150)}) == 3
    assert all(
        set(rows[n].topic_words.split()[:4]) == set(topics[n].split()) for n in range(3)
    )
    assert [rows[n].topic for n in sorted(rows)[150:]] == [None, None]


def test_every_complaint_gets_a_topic_with_large_vocabulary(spark, tmp_path):
    words = ["".join(letters) for letters in combinations("bcdfghjklmnpqrstvwxyz", 4)]
    texts = [
        " ".join(words[start : start + 3]) for start in range(0, len(words), 3)
    ] * 2
    result = complaint_topics(
        spark, write_review_dataset(tmp_path, [(1, t, "2018-01") for t in texts])
    )
    assert len(words) > 5000 and result.dropna(
        subset=["topic", "topic_words"]
    ).count() == len(texts)


def test_single_one_word_complaint_gets_a_topic(spark, tmp_path):
    result = complaint_topics(
        spark, write_review_dataset(tmp_path, [(1, "quebrado", "2018-01")])
    )
    assert collect_rows(result.select("topic", "topic_words")) == [(0, "quebrado")]


def test_unsupervised_topics_agree_with_keyword_classification(spark):
    reasons = {
        row[2]: row[3]
        for row in fetch_sql_rows(SAMPLE_FOLDER, load_statement("classify_complaints"))
    }
    result = complaint_topics(spark, SAMPLE_FOLDER).toPandas()
    crosstab = pd.crosstab(result.topic, result.review_comment_message.map(reasons))
    classified = crosstab.drop(columns=Rules().unexplained_reason)
    assert classified.max(axis=1).sum() > 1.5 * classified.sum().max()


def test_every_edge_case_complaint_gets_a_topic_row(spark, odd_folder):
    result = complaint_topics(spark, odd_folder).select("review_id", "order_id")
    complaints_sql = (
        f"SELECT review_id, order_id FROM ({load_statement('classify_complaints')})"
    )
    assert_matches_sql(result, odd_folder, complaints_sql)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_segments_are_compact_and_stable(spark, odd_folder, tables):
    folder = SAMPLE_FOLDER if tables == "sample" else odd_folder
    result = customer_segments(spark, folder)
    rfm_sql = f"SELECT * EXCLUDE (r_score, f_score, m_score) FROM ({load_statement('customer_rfm')})"
    assert_matches_sql(result.drop("segment"), folder, rfm_sql)

    pdf = result.toPandas()
    features = np.c_[
        pdf.recency_days, np.log1p(pdf.frequency), np.log1p(pdf.monetary.clip(0))
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert distances[pdf.index, pdf.segment].sum() <= (features**2).sum() / 2


def write_order_dataset(tmp_path, orders: list[tuple[str, date]]) -> str:
    """Write orders from (state, day) tuples, with one customer per state."""
    rows = [
        {"order_id": str(index), "customer_id": state, PURCHASED_AT: f"{day} 10:00:00"}
        for index, (state, day) in enumerate(orders)
    ]
    customers = [
        (state, state, None, None, state) for state in {state for state, _ in orders}
    ]
    return write_tables(tmp_path, {ORDERS: rows, CUSTOMERS: customers})


@pytest.mark.parametrize("days, segments", [((1, 1, 1), 1), ((1, 1, 9), 2)])
def test_customers_with_identical_features_share_a_segment(
    spark, tmp_path, days, segments
):
    folder = write_order_dataset(
        tmp_path, [(buyer, date(2018, 1, day)) for buyer, day in zip("abc", days)]
    )
    assignments = dict(
        collect_rows(
            customer_segments(spark, folder).select("customer_unique_id", "segment")
        )
    )
    assert (
        assignments["a"] == assignments["b"]
        and len(set(assignments.values())) == segments
    )


def test_forecast_beats_seasonal_naive_baseline(spark):
    result = forecast_daily_orders(spark, SAMPLE_FOLDER).toPandas()
    counts = {
        (s, day): n
        for day, s, n in fetch_sql_rows(
            SAMPLE_FOLDER, load_statement("stream_daily_orders")
        )
    }
    keys = list(zip(result.estado, result.purchase_date))
    states = {state for state, day in counts if day < date(2018, 8, 1)}
    assert len(set(keys)) == len(keys) == 31 * len(states)
    assert list(result.actual_orders) == [counts.get(key, 0) for key in keys]
    baseline = [
        counts.get((s, date(2018, 7, 25 + (day.day - 1) % 7)), 0) for s, day in keys
    ]
    squared_error = ((result.actual_orders - result.forecast_orders) ** 2).sum()
    assert squared_error < 0.7 * ((result.actual_orders - baseline) ** 2).sum()


def test_forecast_learns_weekly_seasonality_from_training_data_only(spark, tmp_path):
    history = [date(2018, 7, 31) - timedelta(days) for days in range(350)]
    orders = [
        (state, day)
        for day in history
        if day.weekday() < 5
        for state in ("SP", "SP", "RJ")
    ]
    holdout_spike = [("RJ", date(2018, 8, 4)), ("AM", date(2018, 8, 6))] * 500
    rows = forecast_daily_orders(
        spark, write_order_dataset(tmp_path, orders + holdout_spike)
    ).collect()
    assert len(rows) == 2 * 31
    for row in rows:
        expected = {"SP": 2, "RJ": 1}[row.estado] * (row.purchase_date.weekday() < 5)
        assert row.forecast_orders == pytest.approx(expected, abs=0.05)


def test_forecast_trend_increases_smoothly_with_history_length(spark, tmp_path):
    def compute_slope(days: int) -> float:
        counts = {date(2018, 7, 31) - timedelta(age): 40 - age for age in range(days)}
        orders = [("SP", day) for day, count in counts.items() for _ in range(count)]
        rows = forecast_daily_orders(
            spark, write_order_dataset(tmp_path / str(days), orders)
        ).collect()
        forecast = {row.purchase_date.day: row.forecast_orders for row in rows}
        return (forecast[31] - forecast[3]) / 28

    assert 0.4 < compute_slope(27) < compute_slope(28) < 0.65


def test_forecast_from_a_single_day_is_finite(spark, tmp_path):
    result = forecast_daily_orders(
        spark, write_order_dataset(tmp_path, [("SP", date(2018, 7, 31))])
    )
    assert [row.forecast_orders for row in result.collect()] == pytest.approx(
        [1.0] * 31
    )


@pytest.mark.parametrize(
    "height, expected",
    [
        (lambda n: n * n, [3.0, 2.0, 0.5, 0.1]),
        (lambda n: 3 * n, [None] * 4),
        (lambda n: None, [None] * 4),
    ],
    ids=["independent", "volume follows weight", "no heights"],
)
def test_freight_model_recovers_coefficients_when_identifiable(
    spark, tmp_path, height, expected
):
    products = [
        (str(n), None, None, None, None, 100 * n, 10, height(n), 10)
        for n in range(1, 9)
    ]
    items = [
        (
            None,
            None,
            str(n),
            None,
            None,
            price,
            3 + 0.2 * n + 0.05 * (height(n) or 0) + 0.1 * price,
        )
        for n in range(1, 9)
        for price in (0, 50 + n)
    ]
    result = freight_cost_model(
        spark, write_tables(tmp_path, {PRODUCTS: products, ITEMS: items})
    )
    assert [row.coefficient for row in result.collect()] == pytest.approx(expected)


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(spark):
    raw = Marketplace.from_parquet(spark, SAMPLE_FOLDER).raw
    purchases = (
        raw[ITEMS].join(raw[ORDERS], "order_id").join(raw[CUSTOMERS], "customer_id")
    )
    is_holdout = F.pmod(F.xxhash64("order_id", "product_id"), F.lit(5)) == 0
    training, holdout = (
        set(
            collect_rows(
                purchases.where(condition)
                .select("customer_unique_id", "product_id")
                .dropna()
            )
        )
        for condition in (~is_holdout, is_holdout)
    )
    market = with_transformed_table(
        spark, SAMPLE_FOLDER, ITEMS, lambda items: items.where(~is_holdout)
    )
    recommended = set(
        collect_rows(recommend_products(spark, market).drop("place", "score"))
    )

    best_sellers = [
        product for product, _ in Counter(p for _, p in training).most_common(100)
    ]
    baseline = set()
    for buyer in {buyer for buyer, _ in training}:
        baseline.update(
            [(buyer, p) for p in best_sellers if (buyer, p) not in training][:10]
        )
    assert len(recommended) == len(baseline) and not recommended & training
    assert len(recommended & holdout) > 1.3 * len(baseline & holdout)


@pytest.mark.parametrize("changes", [{}, LARGE_DATA_CONF])
def test_recommendations_match_brute_force_scoring(spark, odd_folder, changes):
    histories = defaultdict(list)
    for buyer, product in fetch_sql_rows(
        odd_folder,
        f"""SELECT customer_unique_id, product_id FROM ({load_statement("dated_orders")})
        JOIN order_items USING (order_id) WHERE customer_unique_id || product_id IS NOT NULL
        GROUP BY ALL""",
    ):
        histories[buyer].append(product)
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    cooccurrences = Counter(
        frozenset(pair)
        for history in histories.values()
        for pair in combinations(history, 2)
    )

    def score(product: str, history: list[str]) -> float:
        share = buyer_counts[product] / len(histories)
        prior = recommendations.PRIOR_BUYERS
        counts = [
            (cooccurrences[frozenset((product, owned))], buyer_counts[owned])
            for owned in history
        ]
        return max(
            share,
            *(
                (n_both - 1 + prior * share) / (n_buyers + prior)
                for n_both, n_buyers in counts
            ),
        )

    expected = []
    for buyer, history in histories.items():
        ranked = sorted(
            (-score(product, history), product)
            for product in buyer_counts.keys() - history
        )
        expected += [
            (buyer, rank, p, -neg_score)
            for rank, (neg_score, p) in enumerate(ranked[:10], 1)
        ]
    with settings(spark, changes):
        assert_same_rows(collect_rows(recommend_products(spark, odd_folder)), expected)


def write_purchase_dataset(tmp_path, histories: dict[str, list[str]]) -> str:
    """Write one order per buyer containing all products in their purchase history."""
    tables = {
        CUSTOMERS: [
            {"customer_id": buyer, "customer_unique_id": buyer} for buyer in histories
        ],
        ORDERS: [{"order_id": buyer, "customer_id": buyer} for buyer in histories],
        ITEMS: [
            {"order_id": b, "product_id": p} for b in histories for p in histories[b]
        ],
    }
    return write_tables(tmp_path, tables)


def test_all_products_in_large_order_cooccur_regardless_of_id_order(spark, tmp_path):
    scores = []
    for name, numbers in {
        "rising": range(20),
        "mixed": [7 * n % 20 for n in range(20)],
    }.items():
        basket = [f"p{number:02d}" for number in numbers]
        histories = {f"other{n}": [f"q{n}"] for n in range(30)}
        histories |= {"a": basket, "b": basket, "c": basket, "new": basket[:1]}
        result = recommend_products(
            spark, write_purchase_dataset(tmp_path / name, histories), count=19
        )
        result = result.where("customer_unique_id = 'new'").select(
            "product_id", "score"
        )
        scores.append(
            {basket.index(product): score for product, score in result.collect()}
        )
    expected = dict.fromkeys(range(1, 20), (2 + 50 * 3 / 34) / 54)
    assert scores == [pytest.approx(expected)] * 2


def test_long_histories_read_extra_pages_only_to_skip_purchased_products(
    spark, tmp_path
):
    histories = {f"filler{number}": ["other"] for number in range(200)}
    for shop in ("open", "crowded"):
        # All products in a shop co-occur. Single-product buyers give each one a distinct buyer set.
        catalogue = [f"{shop}{number:03d}" for number in range(150)]
        histories |= {f"single {item}": [item] for item in catalogue}
        histories |= {f"{shop} a": catalogue, f"{shop} b": catalogue}
        histories |= {f"{shop} 30": catalogue[:30], f"{shop} 60": catalogue[30:90]}
    # A high-volume buyer's purchases push those products to the top of each other's candidate
    # lists. In the "open" shop, twenty best-sellers outrank them.
    histories |= {f"fan{n}": [f"open{130 + n % 20}"] for n in range(1000)}
    candidates_read = Counter()
    read_pages = recommendations._read_pages

    def read_pages_spy(candidate_lists, *pages):
        result = read_pages(candidate_lists, *pages)
        candidates_read.update(
            dict(collect_rows(result.groupBy("buyer").agg(F.sum(F.size("offers")))))
        )
        return result

    with mock.patch.object(recommendations, "_read_pages", read_pages_spy):
        recommend_products(spark, write_purchase_dataset(tmp_path, histories))
    for history_size in (30, 60):
        assert candidates_read[f"open {history_size}"] == 16 * (history_size + 1)
        assert candidates_read[f"crowded {history_size}"] <= (2 * history_size + 16) * (
            history_size + 1
        )


def make_nested_histories() -> dict[str, list[str]]:
    """Build histories of each length containing their top candidates, plus products always bought together."""
    catalogue = [f"p{7 * number % 40:02d}" for number in range(40)]
    bundle = [f"p{number:02d} twin" for number in range(0, 36, 3)]
    histories = {f"first {size}": catalogue[:size] for size in range(1, 41)}
    histories |= {
        "kit a": bundle + catalogue[-2:],
        "kit b": bundle + catalogue[-1:],
        "kit c": bundle,
    }
    return histories | {f"other {number}": [f"q{number % 50}"] for number in range(120)}


def brute_force_recommendations(
    histories: dict[str, list[str]], count: int
) -> list[tuple]:
    buyers = defaultdict(set)
    for buyer, history in histories.items():
        for product in history:
            buyers[product].add(buyer)

    def score(product: str, history: list[str]) -> float:
        share = len(buyers[product]) / len(histories)
        prior = recommendations.PRIOR_BUYERS
        counts = [
            (len(buyers[product] & buyers[owned]), len(buyers[owned]))
            for owned in history
        ]
        return max(
            share,
            *(
                (n_both - 1 + prior * share) / (n_buyers + prior)
                for n_both, n_buyers in counts
            ),
        )

    rows = []
    for buyer, history in histories.items():
        ranked = sorted(
            (-score(product, history), product) for product in buyers.keys() - history
        )
        rows += [
            (buyer, rank, p, -neg_score)
            for rank, (neg_score, p) in enumerate(ranked[:count], 1)
        ]
    return rows


@pytest.mark.parametrize(("count", "changes"), [(1, {}), (10, LARGE_DATA_CONF)])
def test_only_long_histories_shuffle_individual_candidates(
    spark, tmp_path, count, changes
):
    histories = make_nested_histories()
    paged_buyers = set()
    read_pages = recommendations._read_pages

    def read_pages_spy(candidate_lists, *pages):
        paged_buyers.update(row.buyer for row in candidate_lists.collect())
        return read_pages(candidate_lists, *pages)

    with (
        settings(spark, changes),
        mock.patch.object(recommendations, "_read_pages", read_pages_spy),
    ):
        actual = collect_rows(
            recommend_products(
                spark, write_purchase_dataset(tmp_path, histories), count
            )
        )
    assert_same_rows(actual, brute_force_recommendations(histories, count))
    assert paged_buyers == {f"first {size}" for size in range(25, 41)}


def test_purchases_are_counted_by_collision_free_integer_codes(spark, tmp_path):
    histories = make_nested_histories()
    original_hash = codes._hash

    def hash_with_initial_collisions(name, seed):
        return original_hash(name, seed) % 7 if seed < 2 else original_hash(name, seed)

    with (
        mock.patch.object(codes, "_hash", hash_with_initial_collisions),
        recording(recommendations, "Baskets") as calls,
    ):
        actual = collect_rows(
            recommend_products(spark, write_purchase_dataset(tmp_path, histories))
        )
    assert_same_rows(actual, brute_force_recommendations(histories, 10))
    assert {dtype for _, baskets in calls for _, dtype in baskets.members.dtypes} == {
        "bigint"
    }


@pytest.mark.parametrize(
    "model",
    [
        predict_late_delivery,
        predict_lead_time,
        open_order_risk,
        predict_bad_review,
        complaint_topics,
        customer_segments,
        forecast_daily_orders,
        recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, model):
    assert collect_rows(model(spark, empty_folder)) == []
