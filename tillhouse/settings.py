"""Business constants and default parameters for reports and jobs."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    def days(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]


class Channel(NamedTuple):
    """A sales channel and its alternative spellings in the order feed."""

    key: int
    name: str
    platform: str
    spellings: tuple[str, ...]


@dataclass(frozen=True)
class CampaignEconomics:
    """Campaign assumptions: cost per contact, margin recovered per accepting churner, and acceptance rate."""

    outreach_cost: Decimal = Decimal("15")
    recovered_margin: Decimal = Decimal("120")
    acceptance_rate: Decimal = Decimal("0.35")

    @property
    def expected_margin(self) -> Decimal:
        """The expected margin recovered per churner contacted."""
        return self.acceptance_rate * self.recovered_margin


# The three sales channels, with their warehouse key, platform and feed spellings.
CHANNELS = (
    Channel(1, "Web", "Desktop / Mobile Browser", ("web", "WEB", "Online-Web")),
    Channel(
        2, "Mobile App", "iOS / Android Native", ("mobile_app", "Mobile-App", "APP")
    ),
    Channel(
        3, "In-Store", "Brick & Mortar POS", ("in_store", "INSTORE", "Physical Store")
    ),
)

# Order statuses. Matching is exact and case-sensitive, so "completed" does not count toward revenue.
COMPLETED = "Completed"
RETURNED = "Returned"
CANCELLED = "Cancelled"

LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Labels for a missing attribute and for a dimension that is rolled up in a total row.
UNKNOWN = "Unknown"
ALL = "All"

SEED = 42
CALENDAR = Period(date(2024, 1, 1), date(2025, 12, 31))
FEATURE_CUTOFF = date(2025, 10, 1)
CHURN_HORIZON_DAYS = 90
CAMPAIGN = CampaignEconomics()

# Days of inactivity after which a customer is due for a win-back offer.
INACTIVITY_DAYS = 45
