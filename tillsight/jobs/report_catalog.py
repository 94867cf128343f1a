"""Definitions of the twelve published reports, including their inputs and CSV layouts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tillsight.functions.credit import CreditTerms
from tillsight.operators import installments, reports
from tillsight.sources.csv_files import ReportLayout


class Derivation(NamedTuple):
    """Rule for deriving a report from an already computed ``source`` report, by aggregating or reusing its rows."""

    source: str
    summarise: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Report:
    """Definition of a report that ``build`` computes from sales aggregated by ``grain``.

    ``counted_in`` names its transaction count column. The first ``key_columns`` columns identify
    a row, and ``rows_shown`` is the preview row limit.
    """

    build: Callable[..., DataFrame]
    grain: tuple[str, ...]
    layout: ReportLayout
    counted_in: str | None = None
    takes_terms: bool = False
    key_columns: int = 1
    rows_shown: int = 20
    derivation: Derivation | None = None

    @property
    def name(self) -> str:
        return self.layout.folder

    @property
    def needs_merchants(self) -> bool:
        return "merchant_id" in self.grain

    def derives_from(self, reports: Sequence["Report"]) -> bool:
        return self.derivation is not None and any(
            report.name == self.derivation.source for report in reports
        )

    def under(self, terms: CreditTerms) -> "Report":
        """Return a copy bound to the given credit terms, or this report if it does not use them."""
        return (
            replace(self, build=partial(self.build, terms=terms))
            if self.takes_terms
            else self
        )


# Downstream consumers depend on these directory names, headers and sort orders.
_REVENUE_HEADERS = {
    "transactions": "Transactions",
    "total_revenue": "Total Revenue",
    "avg_ticket": "Avg Ticket",
}

TOP_MERCHANTS = Report(
    reports.top_merchants_by_month_city,
    grain=("merchant_id", "month_start", "city_id"),
    layout=ReportLayout(
        "question_1",
        headers={
            "month": "Month",
            "city": "City",
            "merchant": "Merchant",
            "purchase_total": "Purchase Total",
            "no_of_sales": "No of sales",
        },
        order={"month_start": asc, "city": asc, "purchase_total": desc},
        lists_merchants=True,
    ),
    counted_in="no_of_sales",
    key_columns=3,
)

AVERAGE_SALES = Report(
    reports.avg_sale_by_merchant_state,
    grain=("merchant_id", "state_id"),
    layout=ReportLayout(
        "question_2",
        headers={
            "merchant": "Merchant",
            "state_id": "State ID",
            "average_amount": "Average Amount",
        },
        order={"unrounded_average": desc},
        lists_merchants=True,
    ),
    key_columns=2,
)

PEAK_HOURS = Report(
    reports.peak_hours_by_category,
    grain=("category", "hour"),
    layout=ReportLayout(
        "question_3",
        headers={"product_category": "Product Category", "hour": "Hour"},
        order={"product_category": asc, "hour": asc},
    ),
    key_columns=2,
)

POPULAR_MERCHANTS = Report(
    reports.popular_merchants,
    grain=("merchant_id",),
    layout=ReportLayout(
        "question_4_popular",
        headers={
            "merchant": "Merchant",
            "merchant_city": "Merchant City",
            "total_transactions": "Total Transactions",
        },
        order={"total_transactions": desc},
        lists_merchants=True,
    ),
    counted_in="total_transactions",
    key_columns=2,
)

MERCHANT_CITIES = Report(
    reports.merchant_city_summary,
    grain=("merchant_id",),
    layout=ReportLayout(
        "question_4_cities",
        headers={
            "merchant_city": "Merchant City",
            "total_merchants": "Total Merchants",
            "total_transactions": "Total Transactions",
        },
        order={"total_transactions": desc},
    ),
    counted_in="total_transactions",
    derivation=Derivation(POPULAR_MERCHANTS.name, reports.by_home_city),
)

CATEGORY_MIX = Report(
    reports.city_category_share,
    grain=("merchant_id", "category"),
    layout=ReportLayout(
        "question_4_correlation",
        headers={
            "merchant_city": "Merchant City",
            "category": "Category",
            "transaction_count": "Transaction Count",
            "pct_of_city_total": "% of City Total",
        },
        order={"merchant_city": asc, "transaction_count": desc},
    ),
    counted_in="transaction_count",
    key_columns=2,
)

CANDIDATE_CITIES = replace(
    MERCHANT_CITIES,
    layout=replace(MERCHANT_CITIES.layout, folder="question_5_cities"),
    derivation=Derivation(MERCHANT_CITIES.name),
)

CATEGORIES = Report(
    reports.recommended_categories,
    grain=("category",),
    layout=ReportLayout(
        "question_5_categories",
        headers={"category": "Category", **_REVENUE_HEADERS},
        order={"total_revenue": desc},
    ),
    counted_in="transactions",
)

MONTHS = Report(
    reports.monthly_seasonality,
    grain=("month_start",),
    layout=ReportLayout(
        "question_5_months",
        headers={"month": "Month", **_REVENUE_HEADERS},
        order={"month_start": asc},
    ),
    counted_in="transactions",
)

HOURS = Report(
    reports.hourly_distribution,
    grain=("hour",),
    layout=ReportLayout(
        "question_5_hours",
        headers={
            "hour": "Hour",
            "transactions": "Transactions",
            "total_revenue": "Total Revenue",
            "pct_of_total": "Pct of Total",
        },
        order={"hour": asc},
    ),
    counted_in="transactions",
    rows_shown=24,
)

PAYMENT_TYPES = Report(
    installments.installment_summary,
    grain=("installments",),
    layout=ReportLayout(
        "question_5_installments_summary",
        headers={
            "payment_type": "Payment Type",
            **_REVENUE_HEADERS,
            "total_expected_profit": "Total Expected Profit",
            "avg_expected_profit": "Avg Expected Profit",
        },
        order={"payment_type": asc},
    ),
    counted_in="transactions",
    takes_terms=True,
)

PLAN_LENGTHS = Report(
    installments.installment_margin_detail,
    grain=("installments",),
    layout=ReportLayout(
        "question_5_installments_detail",
        headers={
            "installments": "Installments",
            "transactions": "Transactions",
            "avg_ticket": "Avg Ticket",
            "cumulative_default_pct": "Cumulative Default %",
            "avg_expected_profit": "Avg Expected Profit",
            "effective_margin_pct": "Effective Margin %",
        },
        order={"installments": asc},
    ),
    counted_in="transactions",
    takes_terms=True,
)

MARKET_REPORTS = (
    TOP_MERCHANTS,
    AVERAGE_SALES,
    PEAK_HOURS,
    POPULAR_MERCHANTS,
    MERCHANT_CITIES,
    CATEGORY_MIX,
)
ADVICE_REPORTS = (
    CANDIDATE_CITIES,
    CATEGORIES,
    MONTHS,
    HOURS,
    PAYMENT_TYPES,
    PLAN_LENGTHS,
)
ALL_REPORTS = MARKET_REPORTS + ADVICE_REPORTS
