"""Run parameters of the reconciliation jobs.

Every business rule that names a partner, a status code, a ledger comment or
a date lives here, so one job definition serves every partner and every day.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class ReconConfig:
    """Parameters of one reconciliation run.

    ``day`` is the business day of the daily reports; ``start``..``end`` is the
    period of the detail report and of the month-long jobs. All days are UTC.
    """

    partner: str = "BANK_A"
    partners: tuple[str, ...] = ("BANK_A", "BANK_B", "BANK_C")
    success: str = "S"
    failed: str = "F"
    accepted: str = "Accept"
    id_marker: str = "CDM"
    service: str = "CDM"
    day: date = date(2024, 1, 22)
    start: date = date(2024, 1, 1)
    end: date = date(2024, 1, 31)
    # ledger comment texts, with {p} standing for the partner code
    credit_comment_template: str = "Wallet credit by {p} deposit card"
    charge_comment_template: str = "{p} deposit card charge"
    reversal_comment_template: str = "{p} deposit card charge-reversed"
    settlement_prefix: str = "CASH DEPOSIT SETTLEMENT"
    # card limit rule: a card-day above either limit is a breach
    card_count_limit: int = 10
    card_amount_limit: Decimal = Decimal("200000.00")
    # instant at which unresolved requests are aged
    as_of_day: date = date(2024, 2, 1)
    # largest gap between a bank row and a request paired without a reference
    match_window_seconds: int = 600
    # how long a streamed request waits for its wallet credit
    credit_window_hours: int = 48
    top_agents: int = 20
    # label of the card limits report; defaults to "<partner> card"
    label: str | None = None

    @property
    def partner_label(self) -> str:
        return self.label or f"{self.partner} card"

    def credit_comment(self, partner: str | None = None) -> str:
        return self.credit_comment_template.format(p=partner or self.partner)

    def charge_comment(self, partner: str | None = None) -> str:
        return self.charge_comment_template.format(p=partner or self.partner)

    def reversal_comment(self, partner: str | None = None) -> str:
        return self.reversal_comment_template.format(p=partner or self.partner)

    def fee_comments(self, partner: str | None = None) -> tuple[str, str]:
        return (self.charge_comment(partner), self.reversal_comment(partner))

    def ledger_comments(self, partner: str | None = None) -> tuple[str, str, str]:
        return (self.credit_comment(partner),) + self.fee_comments(partner)

    def for_day(self, day: date) -> "ReconConfig":
        """The same parameters with the business day and period set to ``day``."""
        return replace(self, day=day, start=day, end=day)

    def days(self) -> list[date]:
        """Every day of the period, in order."""
        return [self.start + timedelta(days=i) for i in range((self.end - self.start).days + 1)]


DEFAULT = ReconConfig()
