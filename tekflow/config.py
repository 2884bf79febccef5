"""Service parameters, held in one frozen object.

All times are UTC epoch milliseconds.  The defaults describe the standard
deployment: two-hour release buckets, a two-hour clock skew allowance, two
weeks of key retention and two days of token-id memory.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
# A rolling interval (the unit of rolling_start_number / rolling_period) is ten minutes.
INTERVAL_MS = 10 * MINUTE_MS
INTERVALS_PER_DAY = 144


@dataclass(frozen=True)
class Settings:
    bucket_ms: int = 2 * HOUR_MS
    device_bucket_ms: int = DAY_MS
    skew_ms: int = 2 * HOUR_MS
    retention_ms: int = 14 * DAY_MS
    ledger_retention_ms: int = 2 * DAY_MS
    token_lifetime_s: int = 3_600
    next_day_token_lifetime_s: int = 3 * 86_400
    next_day_grant_ms: int = 2 * DAY_MS
    key_bytes: int = 16
    origin: str = "ES"
    report_type: int = 1
    decoys_per_day: int = 10
    decoy_days_since_onset: int = 1
    tan_check: bool = True
    # Export archive header and signature info.
    region: str = "es"
    app_bundle_id: str = "org.example.exposure"
    key_version: str = "v1"
    key_id: str = "214"
    algorithm: str = "1.2.840.10045.4.3.2"
    # Keys that one task encodes; an archive of more is encoded by several and joined.
    keys_per_encoding_task: int = 1_000_000

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
