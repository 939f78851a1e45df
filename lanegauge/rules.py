"""The carrier's business codes, defined separately from the logic that applies them."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Rules:
    """Row filter settings and code definitions for the source tables."""

    # Matched exactly (case- and whitespace-sensitive).
    metro_label: str = "METRO"
    metro_towns: tuple[str, ...] = (
        "ALVORIK",
        "BRENDAVO",
        "CASMURE",
        "DORVANEK",
        "ELTHORA",
    )
    excluded_sellers: tuple[str, ...] = ("OWN", "INTERNAL", "TEST")
    excluded_task_sellers: tuple[str, ...] = ("OWN", "INTERNAL", "TEST", "LOCKER")
    not_due_bucket: str = "not_due"
    on_time_buckets: tuple[str, ...] = (
        "delivered_on_time",
        "ofd_on_time",
        "rto_on_time",
    )
    reschedule_status: str = "reschedule"

    # Matched case-insensitively.
    forward_types: tuple[str, ...] = ("forward",)
    reverse_types: tuple[str, ...] = ("rvp",)
    delivered_statuses: tuple[str, ...] = ("delivered", "delivery_update")
    excluded_facilities: tuple[str, ...] = ("large",)
    failure_reasons: tuple[str, ...] = (
        "bad_address",
        "no_cash",
        "not_home",
        "refused",
        "reschedule",
        "unreachable",
    )

    @classmethod
    def from_toml(cls, text: str) -> Rules:
        """Parse rules from TOML text keyed by field name. Omitted fields keep their defaults."""
        defaults = {field.name: field.default for field in fields(cls)}
        overrides = {}
        for name, value in tomllib.loads(text).items():
            if name not in defaults:
                raise ValueError(f"unknown rule: {name}")
            if isinstance(defaults[name], str):
                if not isinstance(value, str):
                    raise ValueError(f"rule {name} must be a string")
                overrides[name] = value
            else:
                if not (
                    isinstance(value, list)
                    and all(isinstance(code, str) for code in value)
                ):
                    raise ValueError(f"rule {name} must be a list of strings")
                overrides[name] = tuple(value)
        return cls(**overrides)


DEFAULT_RULES = Rules()
