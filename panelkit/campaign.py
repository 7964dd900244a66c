"""Campaign calendar: the training window for client features and the prediction window for the target label."""

from dataclasses import dataclass
from datetime import date

from panelkit.functions.sql import is_in, literal

# Clients who hold either product at the cutoff are ineligible for the offer.
EXCLUDING_PRODUCTS = ("creditcard_cobranding", "package_active")


@dataclass(frozen=True)
class Campaign:
    """A training window up to and including the cutoff, followed by a lead gap and a prediction window.

    String properties are SQL expressions evaluated on a single panel row.
    """

    cutoff: date = date(2019, 1, 1)
    training_months: int = 6
    lead_months: int = 1
    prediction_months: int = 2

    def __post_init__(self) -> None:
        if self.cutoff.day != 1:
            raise ValueError(
                f"The cutoff must be the first day of a month, not {self.cutoff}"
            )
        if (
            self.training_months < 1
            or self.prediction_months < 1
            or self.lead_months < 0
        ):
            raise ValueError(
                "A campaign needs a training month, a prediction month and a lead of zero or more"
            )

    def month(self, offset: int) -> date:
        """Return the first day of the month `offset` months after the cutoff."""
        year, month = divmod(self.cutoff.year * 12 + self.cutoff.month - 1 + offset, 12)
        return date(year, month + 1, 1)

    @property
    def history_length(self) -> int:
        return self.training_months + self.lead_months + self.prediction_months

    @property
    def calendar(self) -> list[date]:
        return [
            self.month(n + 1 - self.training_months) for n in range(self.history_length)
        ]

    @property
    def training_window(self) -> list[date]:
        return self.calendar[: self.training_months]

    @property
    def prediction_window(self) -> list[date]:
        return self.calendar[-self.prediction_months :]

    @property
    def at_cutoff(self) -> str:
        return f"month = {literal(self.cutoff)}"

    @property
    def up_to_cutoff(self) -> str:
        return f"month <= {literal(self.cutoff)}"

    @property
    def in_prediction_window(self) -> str:
        return is_in("month", self.prediction_window)

    @property
    def qualifies(self) -> str:
        """Eligibility predicate: true for a cutoff row where all `EXCLUDING_PRODUCTS` are 'No'. Never null."""
        no_excluding_products = " AND ".join(
            f"{product} <=> 'No'" for product in EXCLUDING_PRODUCTS
        )
        return f"coalesce({self.at_cutoff} AND {no_excluding_products}, false)"

    @property
    def took_offer(self) -> str:
        """Label expression: 1 for a prediction month in which the client accepted the offer, otherwise 0."""
        return f"if({self.in_prediction_window} AND target = 1, 1, 0)"

    @property
    def months_from_cutoff(self) -> str:
        return f"((year(month) - {self.cutoff.year}) * 12 + month(month) - {self.cutoff.month})"

    @property
    def period_role(self) -> str:
        offset = self.months_from_cutoff
        return f"""CASE
            WHEN {offset} <= -{self.training_months} THEN 'outside'
            WHEN {offset} <= 0 THEN 'training'
            WHEN {offset} <= {self.lead_months} THEN 'lead'
            WHEN {offset} <= {self.lead_months + self.prediction_months} THEN 'prediction'
            ELSE 'outside' END"""


DEFAULT_CAMPAIGN = Campaign()
