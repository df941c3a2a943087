"""VAT contained in shelf prices.

Prices include VAT. Goods on the reduced-rate list carry 10% VAT, so the tax
inside a price is ``price / 11``; everything else carries 20%, ``price / 6``.
The tax is rounded to kopecks per unit, before any summing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitecon.functions.decimals import money

# Product names taxed at the reduced 10% rate, matched exactly (no trimming,
# case folding or Unicode normalisation), in the order the tax rule lists them.
REDUCED_RATE_NAMES: tuple[str, ...] = (
    "сахар", "сухарики", "сушки", "семечки", "масло льняное", "виноград",
    "масло оливковое", "арбуз", "батон", "йогурт", "сливки", "гречка",
    "овсянка", "макароны", "баранина", "апельсины", "бублики", "хлеб", "горох",
    "сметана", "рыба копченая", "мука", "шпроты", "сосиски", "свинина", "рис",
    "масло кунжутное", "сгущенка", "ананас", "говядина", "соль", "рыба вяленая",
    "масло подсолнечное", "яблоки", "груши", "лепешка", "молоко", "курица",
    "лаваш", "вафли", "мандарины",
)


@dataclass(frozen=True)
class VatRule:
    """Which names take the reduced rate, and the two price divisors."""

    reduced_names: tuple[str, ...] = REDUCED_RATE_NAMES
    reduced_divisor: int = 11
    standard_divisor: int = 6

    def is_reduced(self, name: Column | str) -> Column:
        """True for a name on the reduced list; a NULL name is standard rate."""
        col = F.col(name) if isinstance(name, str) else name
        return F.coalesce(col.isin(list(self.reduced_names)), F.lit(False))

    def unit_tax(self, price: Column | str, name: Column | str) -> Column:
        """``round(price / k, 2)`` half away from zero; NULL for a NULL price.

        ``price`` is ``decimal(18,2)``; dividing by a small integer keeps
        seven places, enough for the rounding to two to be exact for 6 and 11.
        """
        p = F.col(price) if isinstance(price, str) else price
        divisor = F.when(self.is_reduced(name), F.lit(self.reduced_divisor)).otherwise(
            F.lit(self.standard_divisor)
        )
        return money(F.round(p / divisor.cast("decimal(4,0)"), 2))


DEFAULT_VAT = VatRule()
