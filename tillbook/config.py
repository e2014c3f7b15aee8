"""Business configuration for the cash report."""

import hashlib
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum
from typing import Self

INSTORE = "INSTORE"
OUTSTORE = "OUTSTORE"

# Public numbers of the stores that the report covers.
REPORTED_STORES = (
    787,
    1067,
    2708,
    1944,
    1094,
    2444,
    2426,
    580,
    2556,
    440,
    441,
    2770,
    775,
    2635,
    2670,
    2671,
    2627,
    770,
    2668,
    978,
    2776,
    2698,
    404,
    745,
    2857,
)

# Delivery codes for in-store and out-of-store fulfillment.
INSTORE_CODES = (0, 2, 6, 7, 8, 9)
OUTSTORE_CODES = (1, 3, 4, 5, 10)


@dataclass(frozen=True)
class ServiceItem:
    """A service that is sold under its own item id and has no dedicated SKU."""

    item_id: str
    name: str
    label: str


# Services sold at the tills, with their ledger labels.
SERVICE_ITEMS = (
    ServiceItem("4000000004", "home_delivery", "Livraison a domicile"),
    ServiceItem("6000000006", "rental_voucher", "Bon de location"),
    ServiceItem("7000000007", "kiosk_order", "Commande borne"),
)


class Mode(StrEnum):
    """Counting rules used by the report.

    `AS_WRITTEN` counts some sales more than once, and `CORRECTED` removes the double counting. The
    README lists the differences.
    """

    AS_WRITTEN = "as_written"
    CORRECTED = "corrected"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters that control which lines are reported and how they are valued.

    The run date is set explicitly instead of read from the system clock, so all stages use the
    same date and runs are reproducible.
    """

    run_date: date = date(2023, 3, 31)
    start_date: date = date(2021, 1, 1)
    stores: tuple[int, ...] = REPORTED_STORES
    mode: Mode = Mode.AS_WRITTEN

    instore_codes: tuple[int, ...] = INSTORE_CODES
    outstore_codes: tuple[int, ...] = OUTSTORE_CODES

    service_items: tuple[ServiceItem, ...] = SERVICE_ITEMS
    placeholder_sku: int = 0
    exempt_items: tuple[str, ...] = ("1000000001",)
    unit_price_family: int = 3398

    excluded_taxes: tuple[str, ...] = ("ECO",)
    canceled_status: str = "canceled"

    offline_line_types: tuple[str, ...] = ("sale", "return")
    offline_order_type: str = "offline"
    offline_store_type: int = 7

    preview_rows: int = 1000

    def __post_init__(self) -> None:
        if self.start_date > self.run_date:
            raise ValueError(
                f"start date {self.start_date} is after run date {self.run_date}"
            )
        if overlapping_codes := set(self.instore_codes) & set(self.outstore_codes):
            raise ValueError(
                f"delivery codes {sorted(overlapping_codes)} belong to both channels"
            )

    @property
    def is_corrected(self) -> bool:
        return self.mode == Mode.CORRECTED

    def corrected(self) -> Self:
        """Return a copy of this config in `CORRECTED` mode."""
        return replace(self, mode=Mode.CORRECTED)

    def as_written(self) -> Self:
        """Return a copy of this config in `AS_WRITTEN` mode."""
        return replace(self, mode=Mode.AS_WRITTEN)

    def table_name(self, base_name: str) -> str:
        """Return a mode-specific table name, so that both modes can share a warehouse."""
        return f"{base_name}_corrected" if self.is_corrected else base_name

    def fingerprint(self) -> str:
        """Return the config hash, stored with each table to identify the config that built it."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def rules_fingerprint(self) -> str:
        """Hash the config, ignoring run date and preview size, for tables that span run dates."""
        return replace(self, run_date=date.max, preview_rows=0).fingerprint()


DEFAULT_CONFIG = ReportConfig()
