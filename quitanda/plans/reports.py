"""Analysis stage: build the thirteen business reports.

Column names and labels are in Portuguese, as the downstream dashboards expect. Only the two
delivery reports filter on order status, so revenue includes cancelled orders. Rows with a null
grouping key are excluded, and ties are broken by the grouping key.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.functions import business, named
from quitanda.functions.numbers import (
    mean_amount,
    rounded_percent,
    rounded_ratio,
    to_cents,
    to_reais,
    sum_or_zero,
    sum_cents,
)
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import (
    sort_descending,
    share_of_total,
    combine_aggregates,
    union_by_name,
    top_k,
    value_counts,
)
from quitanda.operators.joins import join_dimension
from quitanda.plans import summaries
from quitanda.schemas import ORDERS
from quitanda.session import checkpointed, run_concurrently

_PAYMENT_TERMS = ("payment_type", "payment_installments")
_PERSON = "customer_unique_id"


def aggregate_payment_amounts(payments: DataFrame) -> DataFrame:
    """Project each payment to the additive measures used by the payment reports.

    ``rows`` counts payments, ``values`` counts non-null amounts, and ``cents`` is the amount.
    Pre-aggregating these by payment type and instalment count does not change the reports.
    """
    return payments.select(
        *_PAYMENT_TERMS,
        F.lit(1).alias("rows"),
        F.isnotnull("payment_value").cast("int").alias("values"),
        to_cents("payment_value").alias("cents"),
    )


def gmv_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report A: gross merchandise value, mean and median order value, and marketplace size."""
    market = Marketplace.of(spark, source)
    # Keep the null order_id group so that the same scan also yields the grand total.
    orders = market.payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("cents")
    )
    orders = orders.withColumn(
        "paid_cents", F.when(F.isnotnull("order_id"), F.col("cents"))
    )
    return _build_gmv_summary(market, orders, orders)


def _build_gmv_summary(
    market: Marketplace, amounts: DataFrame, orders: DataFrame
) -> DataFrame:
    return combine_aggregates(
        amounts.agg(to_reais(sum_or_zero("cents")).alias("GMV_total_R$")),
        summaries.summarize_order_values(orders),
        summaries.distinct_counts(orders.sparkSession, market),
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Report B: paid orders, revenue and average order value by month of the reporting period."""
    market = Marketplace.of(spark, source)
    monthly_totals = (
        market.orders_in_period()
        .join(market.order_payments, "order_id")
        .groupBy("ano_mes")
        .agg(F.count("*").alias("pedidos"), F.sum("paid_cents").alias("cents"))
    )
    return format_monthly_revenue(monthly_totals)


def format_monthly_revenue(monthly_totals: DataFrame) -> DataFrame:
    """Format ``pedidos`` and ``cents`` totals per ``ano_mes`` as report B."""
    return monthly_totals.select(
        "ano_mes",
        "pedidos",
        to_reais("cents").alias("receita"),
        mean_amount("cents", "pedidos").alias("ticket_medio"),
    ).orderBy("ano_mes")


def payment_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Report C: transactions, value and share of value by payment type."""
    amounts = aggregate_payment_amounts(Marketplace.of(spark, source).payments)
    return format_payment_mix(totals_by_payment_type(amounts))


def totals_by_payment_type(amounts: DataFrame) -> DataFrame:
    """Count non-null amounts (``transacoes``) and sum ``cents`` by ``payment_type``."""
    return (
        amounts.where(F.col("payment_type").isNotNull())
        .groupBy("payment_type")
        .agg(
            sum_or_zero("values").alias("transacoes"),
            sum_or_zero("cents").alias("cents"),
        )
    )


def format_payment_mix(totals_by_type: DataFrame) -> DataFrame:
    """Format the output of ``totals_by_payment_type`` as report C."""
    mix = totals_by_type.select(
        "payment_type",
        "transacoes",
        to_reais("cents").alias("valor_total"),
        share_of_total("cents").alias("pct_valor"),
    )
    return sort_descending(mix, "valor_total", "payment_type")


def credit_instalment_split(spark: SparkSession, source: Source) -> DataFrame:
    """Report D: upfront versus instalment card payments."""
    market = Marketplace.of(spark, source)
    return _build_instalment_split(
        aggregate_payment_amounts(market.payments), market.rules
    )


def _build_instalment_split(amounts: DataFrame, rules: Rules) -> DataFrame:
    card_amounts = amounts.where(business.is_card_payment(rules))
    grouped = card_amounts.groupBy(business.instalment_label().alias("tipo"))
    return _rank_by_share(grouped.agg(sum_or_zero("rows").alias("transacoes")))


def long_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Report E: card payments with a high instalment count, and their share of all payments."""
    market = Marketplace.of(spark, source)
    return _build_long_receivables(
        aggregate_payment_amounts(market.payments), market.rules
    )


def _build_long_receivables(amounts: DataFrame, rules: Rules) -> DataFrame:
    is_long = business.is_long_receivable(rules)
    cents, count = (
        sum_or_zero(F.when(is_long, F.col(name))) for name in ("cents", "rows")
    )
    return amounts.agg(
        to_reais(cents).alias("valor_R$"),
        rounded_percent(cents, sum_or_zero("cents")).alias("pct_do_GMV"),
        count.alias("transacoes"),
        rounded_percent(count, sum_or_zero("rows")).alias("pct_transacoes"),
    )


def review_score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Report F: review count and share by score, highest score first."""
    counts = value_counts(
        Marketplace.of(spark, source).reviews, "review_score", "nota", "qtd"
    )
    return counts.withColumn("pct", share_of_total("qtd")).orderBy(F.desc("nota"))


def score_by_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Report G: mean score of on-time and late deliveries, weighting each review equally."""
    market = Marketplace.of(spark, source)
    return (
        market.deliveries.join(market.order_scores, "order_id", "left")
        .groupBy("entregue_atrasado")
        .agg(
            rounded_ratio(F.sum("score_sum"), F.sum("score_count")).alias("nota_media")
        )
        .orderBy("entregue_atrasado")
        .select(
            business.lateness_label("entregue_atrasado").alias("status"), "nota_media"
        )
    )


def delivery_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Report H: on-time and late delivery counts, late rate and mean delay of late deliveries."""
    is_late = F.col("entregue_atrasado")
    delivered_count = F.count("*")
    late_count = F.count_if(is_late)
    total_days_late = F.sum(F.when(is_late, F.col("atraso_dias")))
    return Marketplace.of(spark, source).deliveries.agg(
        delivered_count.alias("total_pedidos_entregues"),
        (delivered_count - late_count).alias("entregues_no_prazo"),
        late_count.alias("entregues_atrasados"),
        rounded_percent(late_count, delivered_count).alias("pct_atrasados"),
        rounded_ratio(total_days_late, late_count, digits=1).alias("atraso_medio_dias"),
    )


def high_freight_share(spark: SparkSession, source: Source) -> DataFrame:
    """Report I: count and share of items with and without a high freight-to-price ratio."""
    items = Marketplace.of(spark, source).items
    return _rank_by_share(value_counts(items, "frete_alto", "frete_alto", "qtd_itens"))


def top_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Report J: top categories by revenue, excluding freight.

    Shares are relative to total item revenue, including other categories and unknown products.
    """
    market = Marketplace.of(spark, source)
    shares = summaries.aggregate_category_sales(market).select(
        "categoria",
        to_reais("price_cents").alias("receita_R$"),
        share_of_total("price_cents").alias("pct"),
    )
    known_categories = shares.where(F.col("categoria").isNotNull())
    return top_k(
        known_categories, "receita_R$", "categoria", market.rules.top_categories
    )


def repeat_purchase_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Report K: count and share of purchasing customers who placed more than one order."""
    market = Marketplace.of(spark, source)
    customers = (
        market.with_customer(market.orders, _PERSON)
        .groupBy(_PERSON)
        .agg(_is_repeat_customer())
    )
    return _build_repeat_rate(customers.withColumn("people", F.lit(1)))


def _is_repeat_customer() -> Column:
    # min < max detects multiple distinct orders without the extra shuffle of a distinct count.
    return (F.min("order_id") < F.max("order_id")).alias("is_repeat")


def _build_repeat_rate(counts: DataFrame) -> DataFrame:
    total_count = sum_or_zero("people")
    repeat_count = sum_or_zero(F.when(F.col("is_repeat"), F.col("people")))
    return counts.agg(
        total_count.alias("total_clientes_unicos"),
        repeat_count.alias("clientes_com_recompra"),
        rounded_percent(repeat_count, total_count).alias("taxa_recompra_pct"),
    )


def orders_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Report L: order count and share by customer state."""
    market = Marketplace.of(spark, source)
    orders = market.with_customer(market.orders, "customer_state")
    return _rank_by_share(value_counts(orders, "customer_state", "estado", "pedidos"))


def complaint_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Report M: reasons for lowest-score reviews, classified by keywords in their messages."""
    complaints = Marketplace.of(spark, source).complaints
    return _rank_by_share(value_counts(complaints, "motivo", "motivo", "qtd"))


def _rank_by_share(counts: DataFrame) -> DataFrame:
    label_col, count_col = counts.columns
    return sort_descending(
        counts.withColumn("pct", share_of_total(count_col)), count_col, label_col
    )


# Report functions keyed by export file name.
REPORTS = {
    "A_gmv": gmv_summary,
    "B_evolucao_mensal": monthly_revenue,
    "C_meios_pagamento": payment_mix,
    "D_credito_vista_parcelado": credit_instalment_split,
    "E_recebiveis_longos": long_receivables,
    "F_distribuicao_notas": review_score_distribution,
    "G_atraso_x_nota": score_by_lateness,
    "H_status_entrega": delivery_performance,
    "I_frete_alto": high_freight_share,
    "J_top10_categorias": top_categories,
    "K_recompra": repeat_purchase_rate,
    "L_distribuicao_estados": orders_by_state,
    "M_motivos_nota1": complaint_reasons,
}


def _build_payment_reports(market: Marketplace) -> list[DataFrame]:
    """Build reports A, C, D and E from checkpointed totals by payment type and instalment count."""
    sums = (F.sum(name).alias(name) for name in ("rows", "values", "cents"))
    amounts = _materialize_single_partition(
        aggregate_payment_amounts(market.payments).groupBy(*_PAYMENT_TERMS).agg(*sums)
    )
    return [
        _build_gmv_summary(market, amounts, market.order_payments),
        format_payment_mix(totals_by_payment_type(amounts)),
        _build_instalment_split(amounts, market.rules),
        _build_long_receivables(amounts, market.rules),
    ]


def _build_customer_reports(market: Marketplace) -> list[DataFrame]:
    """Build reports K and L from one join, aggregated to a few checkpointed rows per state."""
    state_col = "customer_state"
    orders = market.raw[ORDERS]
    grouped = (
        join_dimension(
            orders,
            market.customers.select("customer_id", _PERSON, state_col),
            "customer_id",
        )
        .groupingSets([[_PERSON], [state_col]], _PERSON, state_col)
        .agg(_is_repeat_customer(), F.count("*").alias("orders"))
        .groupBy(F.col(state_col).alias("estado"), "is_repeat")
    )
    counts = _materialize_single_partition(
        grouped.agg(F.count(_PERSON).alias("people"), F.sum("orders").alias("n"))
    )
    state_counts = (
        counts.dropna(subset="estado")
        .groupBy("estado")
        .agg(sum_or_zero("n").alias("pedidos"))
    )
    return [_build_repeat_rate(counts), _rank_by_share(state_counts)]


def _materialize_single_partition(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and coalesce it to one partition to avoid downstream shuffles."""
    return checkpointed(df).coalesce(1)


# Groups of reports that share a scan when all reports are built together.
_REPORT_GROUPS = {
    _build_payment_reports: (
        gmv_summary,
        payment_mix,
        credit_instalment_split,
        long_receivables,
    ),
    _build_customer_reports: (repeat_purchase_rate, orders_by_state),
}


def build_reports(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Build all reports from the same cleaned and enriched tables, keyed by export name.

    Reports are planned concurrently because planning can list files, sample join keys and compute
    shared aggregates.
    """
    market = Marketplace.of(spark, source)
    ungrouped = [
        r for r in REPORTS.values() if r not in chain(*_REPORT_GROUPS.values())
    ]
    jobs = {builder: partial(builder, market) for builder in _REPORT_GROUPS}
    results = run_concurrently(
        spark, jobs | {report: partial(report, spark, market) for report in ungrouped}
    )
    for builder, reports in _REPORT_GROUPS.items():
        results.update(zip(reports, results[builder]))
    return {name: results[report] for name, report in REPORTS.items()}


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot sorted reports with any schema into a single DataFrame with one row per cell.

    ``row_no`` is the row's position within its report. Numeric values go in ``number_value`` and
    all others in ``text_value``.
    """
    rows = union_by_name(
        _to_cell_arrays(name, report) for name, report in reports.items()
    )
    row_no = F.row_number().over(Window.partitionBy("report").orderBy("position"))
    numbered = rows.select("report", row_no.alias("row_no"), "cells")
    return numbered.select("report", "row_no", F.inline("cells"))


def _to_cell_arrays(name: str, report: DataFrame) -> DataFrame:
    cells = []
    for column, dtype in report.dtypes:
        is_text = dtype in ("string", "boolean")
        text, number = (
            (named(column), F.lit(None)) if is_text else (F.lit(None), named(column))
        )
        cells.append(
            F.struct(
                F.lit(column).alias("column_name"),
                text.cast("string").alias("text_value"),
                number.cast("double").alias("number_value"),
            )
        )
    return report.select(
        F.lit(name).alias("report"),
        F.monotonically_increasing_id().alias("position"),
        F.array(*cells).alias("cells"),
    )


def all_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Build all thirteen reports in one run and unpivot them to one row per cell."""
    return unpivot_reports(build_reports(spark, source))
