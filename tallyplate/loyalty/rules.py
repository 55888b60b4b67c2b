"""Rules for converting spend into loyalty points."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when


@dataclass(frozen=True)
class PointsRule:
    """Points accrual rule that awards `rate` points per currency unit.

    `multiplier` applies to `bonus_products`, and to all products during a member's first
    `promotion_days`. The two bonuses never stack.
    """

    rate: int = 10
    multiplier: int = 2
    bonus_products: tuple[str, ...] = ("sushi",)
    promotion_days: int = 7

    def everyday_points(self) -> Column:
        """Compute an item's points outside the promotion from its `product_name` and `price`."""
        is_bonus = col("product_name").isin(list(self.bonus_products))
        return col("price") * self.rate * when(is_bonus, self.multiplier).otherwise(1)

    def day_points(self) -> Column:
        """Compute points for an `items.aggregate_customer_days` row with a nullable `join_date`."""
        in_promotion = datediff("order_date", "join_date").between(
            0, self.promotion_days - 1
        )
        promotion_points = col("spent") * (self.rate * self.multiplier)
        return when(in_promotion, promotion_points).otherwise(col("everyday_points"))


STANDARD_RULE = PointsRule()
