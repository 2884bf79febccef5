"""ECDSA P-256 / SHA-256 signing and verification through the ``openssl`` tool.

Keys travel to the tool through anonymous pipes, never through files.  The
signer is a small picklable object, so Spark ships it to the Python workers
that build archives; replace it with any object offering ``sign``, ``key_hash``,
``public_der`` and ``verify(bytes, bytes)``.  The first two take bytes or an open
file, so that large data needn't fit in memory.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import subprocess
from dataclasses import dataclass
from typing import BinaryIO

_TOKEN_HEADER = b'{"alg":"ES256","typ":"JWT"}'


def _run(args: list[str], data: bytes | BinaryIO, piped: list[bytes]) -> subprocess.CompletedProcess:
    fds = []
    try:
        for blob in piped:
            r, w = os.pipe()
            os.write(w, blob)
            os.close(w)
            fds.append(r)
        args = [a.format(*fds) for a in args]
        source = {"input": data} if isinstance(data, bytes) else {"stdin": data}
        return subprocess.run(args, **source, pass_fds=tuple(fds), capture_output=True, check=False)
    finally:
        for r in fds:
            os.close(r)


def _base64url(data: bytes) -> str:
    return base64.urlsafe_b64encode(data).decode("ascii").rstrip("=")


def _from_base64url(text: str) -> bytes:
    return base64.urlsafe_b64decode(text + "=" * (-len(text) % 4))


def _der_to_raw(der: bytes) -> bytes:
    """The two 32-byte numbers of a P-256 signature, as compact tokens hold them."""
    end = 4 + der[3]
    return b"".join(n.lstrip(b"\0").rjust(32, b"\0") for n in (der[4:end], der[end + 2 :]))


def _raw_to_der(raw: bytes) -> bytes:
    numbers = b""
    for n in (raw[:32].lstrip(b"\0") or b"\0", raw[32:].lstrip(b"\0") or b"\0"):
        n = b"\0" + n if n[0] > 127 else n
        numbers += bytes([2, len(n)]) + n
    return bytes([0x30, len(numbers)]) + numbers


@dataclass(frozen=True)
class Verifier:
    public_der: bytes

    def verify(self, data: bytes, signature: bytes) -> bool:
        if not signature:
            return False
        p = _run(["openssl", "dgst", "-sha256", "-keyform", "DER", "-verify", "/dev/fd/{0}", "-signature", "/dev/fd/{1}"],
                 data, [self.public_der, signature])
        return p.returncode == 0

    def read_token(self, token: str) -> dict | None:
        """The claims of a compact ES256 token, or None unless its signature fits."""
        signed, _, signature = token.rpartition(".")
        raw = _from_base64url(signature)
        if len(raw) != 64 or not self.verify(signed.encode("ascii"), _raw_to_der(raw)):
            return None
        return json.loads(_from_base64url(signed.split(".")[1]))

    def key_hash(self, body: bytes | BinaryIO) -> bytes:
        """SHA-256 of ``body`` followed by the public key's X.509 encoding."""
        digest = hashlib.sha256(body) if isinstance(body, bytes) else hashlib.file_digest(body, "sha256")
        digest.update(self.public_der)
        return digest.digest()


@dataclass(frozen=True)
class Signer(Verifier):
    private_pem: bytes = b""

    @staticmethod
    def generate() -> "Signer":
        """A fresh P-256 key pair (for tests and ephemeral runs)."""
        pem = subprocess.run(["openssl", "ecparam", "-name", "prime256v1", "-genkey", "-noout"],
                             capture_output=True, check=True).stdout
        der = _run(["openssl", "ec", "-pubout", "-outform", "DER"], pem, []).stdout
        return Signer(public_der=der, private_pem=pem)

    def sign(self, data: bytes | BinaryIO) -> bytes:
        """X9.62 DER ECDSA signature of SHA-256(data)."""
        p = _run(["openssl", "dgst", "-sha256", "-sign", "/dev/fd/{0}"], data, [self.private_pem])
        if p.returncode != 0:
            raise RuntimeError(p.stderr.decode("utf-8", "replace"))
        return p.stdout

    def sign_token(self, claims: str) -> str:
        """A compact ES256 token over ``claims``, a JSON object as text."""
        signed = f"{_base64url(_TOKEN_HEADER)}.{_base64url(claims.encode())}"
        return f"{signed}.{_base64url(_der_to_raw(self.sign(signed.encode('ascii'))))}"

    def verifier(self) -> Verifier:
        return Verifier(self.public_der)


def content_hash_b64(body: bytes) -> str:
    """Base64 SHA-256 of a publication body, as used in manifests."""
    return base64.b64encode(hashlib.sha256(body).digest()).decode("ascii")
