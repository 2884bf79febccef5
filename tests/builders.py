"""Small hand-built inputs for the tests.

Everything here is made up for the tests: tokens carry a placeholder
signature and invented claims, keys are ASCII text in base64.
"""

from __future__ import annotations

import base64
import json
import uuid

from tekflow.sources.tables import SCHEMAS

DAY = 86_400_000
HOUR = 3_600_000
MIN = 60_000
# A fixed "today" at midnight: 2024-03-05.
D = 1_709_596_800_000


def b64url(obj) -> str:
    raw = obj if isinstance(obj, bytes) else json.dumps(obj, separators=(",", ":")).encode()
    return base64.urlsafe_b64encode(raw).decode().rstrip("=")


def token(now_ms: int, scope: str = "exposed", onset: str | None = "2024-03-01", fake="0", jti: str | None = None,
          life_s: int = 300, tan: str | None = "TAN000000001", efgs: bool | None = True, extra: dict | None = None,
          alg: str = "ES256", signature: str = "c2lnbmF0dXJl") -> str:
    """A made-up compact token; the signature part is a placeholder."""
    iat = now_ms // 1000 - 10
    claims = {"jti": jti or str(uuid.uuid4()), "sub": "subject-1", "iat": iat, "exp": iat + life_s, "scope": scope}
    for k, v in (("onset", onset), ("fake", fake), ("tan", tan), ("efgs", efgs)):
        if v is not None:
            claims[k] = v
    claims.update(extra or {})
    return f"{b64url({'alg': alg, 'typ': 'JWT'})}.{b64url(claims)}.{signature}"


def key_text(i: int) -> str:
    """Base64 of 16 ASCII bytes, unique per ``i``."""
    return base64.b64encode(f"testkey-{i:08d}".encode()).decode()


def key(i: int, day: int, rp: int = 144, risk: int = 0, fake: int = 0, visited=None, text: str | None = None) -> dict:
    k = {"keyData": text or key_text(i), "rollingStartNumber": day * 144, "rollingPeriod": rp,
         "transmissionRiskLevel": risk, "fake": fake}
    if visited is not None:
        k["visitedCountries"] = visited
    return k


def body(keys: list[dict], delayed: int | None = None, kind: str = "v1") -> str:
    if kind == "next_day":
        return json.dumps({"delayedKey": keys[0]})
    b = {"gaenKeys": keys}
    if kind in ("v1", "device") and delayed is not None:
        b["delayedKeyDate"] = delayed
    return json.dumps(b)


def padded_keys(real: list[dict], day: int, n: int = 14) -> list[dict]:
    """``real`` keys followed by fake padding keys up to ``n``."""
    out = list(real)
    i = 900_000
    while len(out) < n:
        out.append(key(i + len(out), day, fake=1))
    return out


def upload_row(upload_id: int, upload_ms: int, kind: str, tok: str | None, bdy: str,
               agent: str = "app;1.0.0;1;iOS;17.0", device: str | None = None) -> tuple:
    return (upload_id, upload_ms, kind, agent, device, tok, bdy)


def uploads_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS["upload_requests"])


def day_of(ms: int) -> int:
    return ms // DAY
