"""Business-specific and per-run configuration."""

import tomllib
from dataclasses import dataclass
from datetime import UTC, date, datetime

MEBIBYTE = 1024 * 1024


@dataclass(frozen=True)
class LeadEvents:
    """Names of the web events that count as a lead, and the categories reported separately."""

    form: tuple[str, ...] = ("form_submission",)
    phone: tuple[str, ...] = ("phone_call", "phone_link_click")
    booking: tuple[str, ...] = ("visit_bookings",)
    key: tuple[str, ...] = (*form, *phone, *booking, "Chat", "email_link_click")

    def __post_init__(self) -> None:
        non_key_events = sorted(
            {*self.form, *self.phone, *self.booking} - set(self.key)
        )
        if non_key_events:
            raise ValueError(
                f"form, phone and booking events must be key events too: {non_key_events}"
            )


@dataclass(frozen=True)
class Settings:
    """Run parameters. Jobs never read the system clock, so any day's run is reproducible."""

    now: datetime = datetime(2026, 10, 14, 9, 15, tzinfo=UTC)
    phone_salt: str = "phone-salt"
    lead_events: LeadEvents = LeadEvents()
    receivables_ceiling: int = 25_000
    monthly_won_target: int = 400_000
    monthly_operating_expense: int = 275_000
    monthly_recurring_deal_target: int = 28
    # An email or phone shared by more profiles than this is a placeholder, not a household.
    household_size: int = 4
    # Each file is decoded by a single task, so files over these limits are reported and skipped.
    max_report_bytes: int = 25 * MEBIBYTE
    max_statement_bytes: int = 20 * MEBIBYTE
    max_export_bytes: int = 50 * MEBIBYTE
    # Load timestamp for all files in a run. If unset, newer uploads count as loaded later.
    files_loaded_at: datetime | None = None
    # Whether the audit excludes support accounts missing from the vendor's latest invoice.
    newest_support_invoice_only: bool = False
    # Interval in days between billing refetches for a settled project.
    recheck_days: int = 7
    # A field absent from all records for this many days is considered no longer sent.
    field_quiet_days: int = 30
    # Deals created before this date have no usable stage history.
    stage_history_since: date = date(2023, 1, 1)
    # When the subscription leak was last reported; changes are measured from this baseline.
    last_report_at: datetime = datetime(2026, 10, 12, 9, 15, tzinfo=UTC)
    # Cutover date: the first day recorded in the current ledger rather than the legacy one.
    books_moved_on: date = date(2022, 4, 1)
    # Years for which the legacy books were condensed, so no full general ledger exists.
    totals_only_years: tuple[int, ...] = (2011, 2012, 2013, 2014)

    def __post_init__(self) -> None:
        if self.now.tzinfo is None or self.last_report_at.tzinfo is None:
            raise ValueError("now and last_report_at need a time zone")

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()

    @property
    def this_month(self) -> date:
        return self.today.replace(day=1)


DEFAULTS = Settings()


def read_settings(path: str, now: datetime) -> Settings:
    """Load settings from a TOML file keyed by field name. Omitted fields keep their defaults."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    events = {
        category: tuple(names)
        for category, names in config.pop("lead_events", {}).items()
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
    return Settings(now=now, lead_events=LeadEvents(**events), **overrides)
