"""Constant-elasticity demand model and revenue-maximizing pricing under a supply constraint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, when

from fareguard.functions.values import as_column

# Pricing model defaults and the bounds on recommended daily prices.
DEFAULT_ELASTICITY = -2.0
DEFAULT_NOMINAL_PRICE = 55.0
DEFAULT_SUPPLY = 30.0
MIN_PRICE = 10.0
MAX_PRICE = 150.0

Operand = Column | str | float


def clamp_price(price: Column) -> Column:
    """Clamp a price to the allowed range, preserving nulls."""
    return (
        when(price < MIN_PRICE, MIN_PRICE)
        .when(price > MAX_PRICE, MAX_PRICE)
        .otherwise(price)
    )


def round_price(price: Column) -> Column:
    """Round to a whole number, ties to even. Rounding to six decimals first stops float error from breaking ties."""
    return rint(rint(price * 1e6) / 1e6)


class DemandModel:
    """Models demand as ``nominal_demand * (price / nominal_price) ** elasticity``. Operands are numbers or columns.

    Revenue is proportional to ``price ** (1 + elasticity)``, which is monotonic in price. The optimal price
    therefore lies on a boundary of the feasible range, so no numerical solver is needed.
    """

    def __init__(
        self,
        nominal_demand: Operand,
        elasticity: Operand = DEFAULT_ELASTICITY,
        nominal_price: Operand = DEFAULT_NOMINAL_PRICE,
    ) -> None:
        self.nominal_demand = as_column(nominal_demand)
        self.elasticity = as_column(elasticity)
        self.nominal_price = as_column(nominal_price)

    def demand_at(self, price: Operand) -> Column:
        """Return demand at ``price``; null unless both prices are positive and nominal demand is non-negative."""
        price = as_column(price)
        scaled_demand = self.nominal_demand * F.pow(
            try_divide(self.nominal_price, price), -self.elasticity
        )
        demand = when(self.nominal_demand > 0, scaled_demand).when(
            self.nominal_demand == 0, 0.0
        )
        return when((price > 0) & (self.nominal_price > 0), demand)

    def feasible(self, supply: Operand, tolerance: float = 0.0) -> Column:
        """Return whether any price in range keeps demand within supply; null if demand or supply is undefined."""
        supply = as_column(supply)
        return when(
            supply >= 0, self.demand_at(self._quietest_price()) <= supply + tolerance
        )

    def best_price(
        self, supply: Operand, score: Operand = 1.0, tolerance: float = 0.0
    ) -> Column:
        """Return the rounded price in range that maximizes ``score * revenue`` subject to demand <= supply.

        Ties go to the lowest feasible price. If no price is feasible, return the price bound with lower demand.
        Return null if demand is undefined, or if supply or score is null or negative.
        """
        score = as_column(score)
        max_demand = as_column(supply) + tolerance
        is_revenue_increasing = (
            (self.elasticity > -1) & (self.nominal_demand > 0) & (score > 0)
        )
        unconstrained_price = when(is_revenue_increasing, MAX_PRICE).otherwise(
            MIN_PRICE
        )
        clearing_price = self.nominal_price * F.pow(
            try_divide(self.nominal_demand, max_demand),
            try_divide(lit(-1.0), self.elasticity),
        )
        is_feasible = self.feasible(supply, tolerance)
        price = (
            when(~is_feasible, self._quietest_price())
            .when(
                self.demand_at(unconstrained_price) <= max_demand, unconstrained_price
            )
            .otherwise(clamp_price(clearing_price))
        )
        return when(is_feasible.isNotNull() & (score >= 0), round_price(price))

    def _quietest_price(self) -> Column:
        return when(self.elasticity > 0, MIN_PRICE).otherwise(MAX_PRICE)
