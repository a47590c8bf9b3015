"""Operator contract terms that determine which prints count and the amount payable per day."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from kioskledger.vocabulary import CANCELLED_STATUS, FORMS, FORMS_CATEGORY

# Default commission per print and public holidays, for jobs run without those tables.
DEFAULT_RATES = {
    FORMS["form_50"]: Decimal(5),
    FORMS["form_125"]: Decimal(10),
    FORMS["form_175"]: Decimal(10),
}
DEFAULT_HOLIDAYS = (date(2024, 1, 7), date(2024, 1, 25))


@dataclass(frozen=True)
class Terms:
    """Scalar contract parameters and two optional validation checks.

    Attributes:
        category: Registry category whose deployment dates apply.
        daily_minimum: Amount guaranteed per deployed machine and working day.
        weekly_off: Weekdays without a guarantee; Monday is 0.
        excluded_codes: Machine codes that mark test prints.
        cancelled_statuses: Print statuses that earn no commission, matched exactly.
        reject_unrated: Fail on a document type without a rate instead of paying 0 for it.
        max_period_days: Fail if a ledger would span more days. One print from a kiosk with an
            incorrect clock extends the period, which inflates every machine's guarantee.
    """

    category: str = FORMS_CATEGORY
    daily_minimum: Decimal = Decimal(400)
    weekly_off: Sequence[int] = (4,)
    excluded_codes: Sequence[int] = (9999,)
    cancelled_statuses: Sequence[str] = (CANCELLED_STATUS,)
    reject_unrated: bool = False
    max_period_days: int | None = None


STANDING_TERMS = Terms()


@dataclass(frozen=True)
class Contract:
    """Reference tables and terms used to compute payable amounts from the print log.

    Attributes:
        registry: Deployment dates, one row per category and location.
        rates: Commission per print, with ``doc_type`` and ``rate`` columns.
        holidays: Public holidays, in a ``day`` column; may contain duplicates.
        terms: Scalar contract parameters.
    """

    registry: DataFrame
    rates: DataFrame
    holidays: DataFrame
    terms: Terms = STANDING_TERMS
