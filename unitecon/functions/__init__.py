"""Column expressions: exact decimals, calendar rules, VAT and tariffs."""

from unitecon.functions.calendar import event_date, iso_weekday, padded_weekday_name
from unitecon.functions.decimals import MONEY, money, round_percent, round_ratio
from unitecon.functions.tariffs import DEFAULT_TARIFFS, CostTariffs
from unitecon.functions.vat import DEFAULT_VAT, REDUCED_RATE_NAMES, VatRule

__all__ = [
    "MONEY",
    "money",
    "round_ratio",
    "round_percent",
    "event_date",
    "iso_weekday",
    "padded_weekday_name",
    "CostTariffs",
    "DEFAULT_TARIFFS",
    "VatRule",
    "DEFAULT_VAT",
    "REDUCED_RATE_NAMES",
]
