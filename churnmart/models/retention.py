"""Retention call lists and next-best-action selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnmart.functions.numbers import finite
from churnmart.models.scorecard import Scorecard, points_to_risk
from churnmart.operators.columns import temp_column_name
from churnmart.operators.joins import lookup_join
from churnmart.operators.labels import has_churned
from churnmart.operators.ranking import number_rows
from churnmart.operators.sizing import checkpoint_and_measure
from churnmart.schema import Table

CALL_LIST = Table(
    "retention_call_list",
    {
        "as_of_date": "date",
        "model_version": "string",
        "customer_id": "string",
        "contract": "string",
        "call_rank": "bigint",
        "monthly_charges": "double",
        "risk": "double",
        "revenue_at_risk": "double",
    },
)


@dataclass(frozen=True)
class Offer:
    """A retention offer that an agent can make to a customer.

    Attributes:
        feature, value: the feature to change and its new value, if the offer changes the plan.
        open_to: the current values of ``feature`` that make a customer eligible.
        discount: the discount as a fraction of the monthly charge.
        monthly_cost: the monthly cost of providing the offer.
    """

    name: str
    feature: str | None = None
    value: str | None = None
    open_to: tuple[str, ...] = ()
    discount: float = 0.0
    monthly_cost: float = 0.0


NO_ACTION = Offer("no_action")

# The default discounts and costs are assumptions. Replace them with the provider's own figures.
DEFAULT_OFFERS = (
    Offer(
        "one_year_contract", "contract", "One year", ("Month-to-month",), discount=0.05
    ),
    Offer(
        "two_year_contract",
        "contract",
        "Two year",
        ("Month-to-month", "One year"),
        discount=0.15,
    ),
    Offer(
        "card_autopay",
        "payment_method",
        "Credit card",
        ("Electronic check", "Mailed check"),
        discount=0.02,
    ),
    Offer("free_tech_support", "tech_support", "Yes", ("No",), monthly_cost=3.0),
    Offer("free_online_security", "online_security", "Yes", ("No",), monthly_cost=2.0),
    Offer("loyalty_discount", discount=0.10),
)


def filter_paying_customers(snapshot_df: DataFrame) -> DataFrame:
    """Return customers who have not churned and have a positive monthly charge."""
    return snapshot_df.filter(~has_churned() & (finite("monthly_charges") > 0))


def build_call_list(
    snapshot_df: DataFrame, scorecard: Scorecard, top_percent: int = 5
) -> DataFrame:
    """Return the top ``top_percent``% of paying customers per contract by monthly revenue at risk.

    The data is skewed (one contract type usually covers half of all customers), so the ranking is
    distributed across many tasks.
    """
    candidates_df = (
        scorecard.score(filter_paying_customers(snapshot_df))
        .withColumn("revenue_at_risk", F.col("risk") * F.col("monthly_charges"))
        .select(*(name for name in CALL_LIST.columns if name != "call_rank"))
    )
    ranked_df = number_rows(
        candidates_df,
        ["contract"],
        [F.desc("revenue_at_risk"), "customer_id"],
        "call_rank",
    )
    # Wrap the join key in a struct to make it null-safe, so null contracts get their count too.
    join_key = F.struct("contract").alias("group")
    contract_counts = checkpoint_and_measure(ranked_df.groupBy("contract").count())
    joined_df = lookup_join(
        ranked_df.select("*", join_key),
        contract_counts.derive(lambda counts_df: counts_df.select(join_key, "count")),
        ["group"],
        spread_by="customer_id",
    )
    is_in_top = (F.col("call_rank") - 1) * 100 < F.col("count") * top_percent
    return joined_df.filter(is_in_top).select(*CALL_LIST.columns)


def choose_actions(
    snapshot_df: DataFrame,
    scorecard: Scorecard,
    offers: Sequence[Offer] = DEFAULT_OFFERS,
    months: int = 12,
) -> DataFrame:
    """Choose the revenue-maximising offer for each paying customer with at least average risk.

    Customers are rescored as if they had accepted each offer they are eligible for. Expected
    revenue over ``months`` months, net of the offer's cost, is compared with the ``no_action``
    baseline, which is chosen if no offer beats it. The scorecard captures correlation with churn,
    not causation, so validate an offer's effect with an experiment.
    """
    scored_df = scorecard.score(filter_paying_customers(snapshot_df))
    charge = F.col("monthly_charges")
    feature_inputs: dict[str, tuple[str, Column]] = {}

    def build_points_delta(feature: str, value: Column) -> Column:
        before_col = f"_{feature}_points"
        after_col = temp_column_name("points")
        feature_inputs.update(
            {before_col: (feature, F.col(feature)), after_col: (feature, value)}
        )
        return F.col(after_col) - F.col(before_col)

    def build_offer_struct(offer: Offer) -> Column:
        is_eligible = F.lit(True)
        points = F.col("points")
        price = charge * (1 - offer.discount)
        if offer.feature:
            is_eligible = F.col(offer.feature).isin(*offer.open_to)
            points += build_points_delta(offer.feature, F.lit(offer.value))
        if offer.discount:
            points += build_points_delta("monthly_charges", price)
        return F.struct(
            F.lit(offer.name).alias("name"),
            is_eligible.alias("is_open"),
            points.alias("points"),
            (price - offer.monthly_cost).alias("margin"),
        )

    def evaluate_offer(offer: Column) -> Column:
        risk = points_to_risk(offer["points"])
        return F.struct(
            (offer["margin"] * _expected_months(risk, months)).alias("revenue"),
            (offer["name"] == NO_ACTION.name).alias("wins_ties"),
            offer["name"].alias("action"),
            risk.alias("risk"),
        )

    eligible_offers = F.filter(
        F.array(*map(build_offer_struct, [NO_ACTION, *offers])),
        lambda offer: offer["is_open"],
    )
    # Cap at the maximum: floating-point error could push the mean of equal risks above all of them.
    average_risk = scored_df.agg(F.least(F.avg("risk"), F.max("risk"))).scalar()
    return (
        scorecard.with_feature_points(scored_df, feature_inputs)
        .filter(F.col("risk") >= average_risk)
        .withColumn("outcomes", F.transform(eligible_offers, evaluate_offer))
        .withColumns({"as_is": F.col("outcomes")[0], "best": F.array_max("outcomes")})
        .selectExpr(
            "customer_id",
            "as_of_date",
            "model_version",
            "contract",
            "monthly_charges",
            "risk",
            "best.action AS action",
            "best.risk AS risk_after",
            "as_is.revenue AS expected_revenue",
            "best.revenue AS expected_revenue_after",
            "best.revenue - as_is.revenue AS revenue_kept",
        )
    )


def _expected_months(monthly_risk: Column, months: int) -> Column:
    """Return the expected paid months out of the next ``months``, assuming independent churn."""
    survival_prob = 1 - monthly_risk
    return F.coalesce(
        F.try_divide(
            survival_prob * (1 - F.pow(survival_prob, months)), 1 - survival_prob
        ),
        F.lit(months),
    )
