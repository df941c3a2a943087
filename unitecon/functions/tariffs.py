"""Operating-cost tariffs.

The business switched tariffs at the end of August: every date in month 8 (of
any year) takes the August rate, every other month the later rate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitecon.functions.calendar import in_month
from unitecon.functions.decimals import money


@dataclass(frozen=True)
class CostTariffs:
    """Cost rates in currency units.

    Defaults: assembly 140 per order in August, 115 otherwise; fixed site
    cost 120,000 per sales day in August, 150,000 otherwise; 150 per courier
    delivery; a daily bonus of 400 in August, 500 otherwise, to each courier
    with at least five paid deliveries that day.
    """

    switch_month: int = 8
    assembly_per_order: tuple[int, int] = (140, 115)
    fixed_per_day: tuple[int, int] = (120_000, 150_000)
    pay_per_delivery: int = 150
    bonus_per_courier: tuple[int, int] = (400, 500)
    bonus_min_deliveries: int = 5

    def by_month(self, date: Column | str, rates: tuple[int, int]) -> Column:
        """The first rate in the switch month, the second in any other month."""
        first, other = rates
        return money(F.when(in_month(date, self.switch_month), F.lit(first)).otherwise(F.lit(other)))

    def assembly_rate(self, date: Column | str) -> Column:
        return self.by_month(date, self.assembly_per_order)

    def fixed_cost(self, date: Column | str) -> Column:
        return self.by_month(date, self.fixed_per_day)

    def bonus_rate(self, date: Column | str) -> Column:
        return self.by_month(date, self.bonus_per_courier)

    def delivery_rate(self) -> Column:
        return money(F.lit(self.pay_per_delivery))


DEFAULT_TARIFFS = CostTariffs()
