"""Encoding and decoding of the exposure-key export format.

An export body is the 16-byte header ``EK Export v1`` padded with spaces,
followed by a proto2 ``Export`` message.  The messages are small and flat, so
they are written field by field here; a proto2 field set to 0 is still
written.  These helpers run inside Arrow-batched tasks, one archive at a
time.

Field numbers (proto2):
  Export:        1 start fixed64, 2 end fixed64, 3 region string, 4 batch number int32,
                 5 batch size int32, 6 signature info (message), 7 key (message, repeated),
                 8 revised key (message, repeated): a published key whose report type has changed
  Key:           1 key bytes, 2 risk level int32 (v1 only), 3 rolling start int32,
                 4 rolling period int32, 5 report type enum (v2), 6 days since onset sint32 (v2)
  SignatureInfo: 1 app bundle id, 3 key version, 4 key id, 5 algorithm (all strings)
  SignatureList: 1 signature (message, repeated)
  Signature:     1 signature info, 2 batch number int32, 3 batch size int32, 4 signature bytes
"""

from __future__ import annotations

import io
import os
import shutil
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

HEADER = b"EK Export v1".ljust(16, b" ")
KEYS, REVISED_KEYS = 7, 8
KEY_NUMBERS = {2: "transmission_risk_level", 3: "rolling_start_number", 4: "rolling_period", 5: "report_type",
               6: "days_since_onset"}

VARINT, FIXED64, LEN, FIXED32 = 0, 1, 2, 5


def varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64  # negative int32/int64 values take ten bytes, as two's complement
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zigzag32(n: int) -> int:
    return (n << 1) ^ (n >> 31)


def tag(field: int, wire: int) -> bytes:
    return varint((field << 3) | wire)


def f_varint(field: int, v: int) -> bytes:
    return tag(field, VARINT) + varint(int(v))


def f_bytes(field: int, b: bytes) -> bytes:
    return tag(field, LEN) + varint(len(b)) + b


def f_str(field: int, s: str) -> bytes:
    return f_bytes(field, s.encode("utf-8"))


def f_fixed64(field: int, v: int) -> bytes:
    return tag(field, FIXED64) + struct.pack("<Q", v & 0xFFFFFFFFFFFFFFFF)


def signature_info(key_version: str, key_id: str, algorithm: str, app_bundle_id: str | None = None) -> bytes:
    out = b""
    if app_bundle_id is not None:
        out += f_str(1, app_bundle_id)
    return out + f_str(3, key_version) + f_str(4, key_id) + f_str(5, algorithm)


def key_v1(data: bytes, risk: int, rsn: int, rp: int) -> bytes:
    return f_bytes(1, data) + f_varint(2, risk) + f_varint(3, rsn) + f_varint(4, rp)


def key_v2(data: bytes, rsn: int, rp: int, report_type: int, days_since_onset: int) -> bytes:
    return f_bytes(1, data) + f_varint(3, rsn) + f_varint(4, rp) + f_varint(5, report_type) + f_varint(
        6, zigzag32(int(days_since_onset))
    )


def export_body(start_s: int, end_s: int, region: str, sig_info: bytes, keys: list[bytes]) -> bytes:
    msg = bytearray()
    msg += f_fixed64(1, start_s) + f_fixed64(2, end_s) + f_str(3, region) + f_varint(4, 1) + f_varint(5, 1)
    msg += f_bytes(6, sig_info)
    return HEADER + bytes(msg) + export_keys(keys)


def export_keys(keys: list[bytes]) -> bytes:
    """The keys as the last field of an export body; parts written one after another form one list."""
    return b"".join(f_bytes(7, k) for k in keys)


def varint_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``varint`` of each int64 value as a row of bytes, and which of the bytes are in use."""
    groups = values.astype(np.int64).view(np.uint64)[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    used = groups > 0
    used[:, 0] = True
    groups = groups[:, : max(1, int(used.sum(1).max(initial=1)))]
    return ((groups & np.uint64(0x7F)) | ((groups > 0x7F) * np.uint64(0x80))).astype(np.uint8), used[:, : groups.shape[1]]


def encode_keys(data: list[bytes], fields: dict[int, np.ndarray], field: int = KEYS) -> bytes:
    """``export_keys`` for whole columns: the bytes of each key and its number fields, by field number.

    ``field`` is the list of the export that the keys belong to.

    Every field becomes a few columns of bytes.  Side by side, without the unused ones, they are the keys one after another.
    """
    n, sizes = len(data), np.fromiter(map(len, data), np.int64, len(data))
    same = lambda value: (np.full((n, 1), value, np.uint8), np.ones((n, 1), bool))
    inside = np.arange(int(sizes.max(initial=0))) < sizes[:, None]
    text = np.zeros(inside.shape, np.uint8)
    text[inside] = np.frombuffer(b"".join(data), np.uint8)
    columns = [same(1 << 3 | LEN), varint_columns(sizes), (text, inside)]
    for number, values in fields.items():
        columns += [same(number << 3 | VARINT), varint_columns(values)]
    lengths = sum(used.sum(1) for _, used in columns)
    columns = [same(field << 3 | LEN), varint_columns(lengths), *columns]
    cells, used = (np.concatenate(side, axis=1) for side in zip(*columns))
    return cells[used].tobytes()


def signature_list(sig_info: bytes, signature: bytes) -> bytes:
    one = f_bytes(1, sig_info) + f_varint(2, 1) + f_varint(3, 1) + f_bytes(4, signature)
    return f_bytes(1, one)


# ---------------------------------------------------------------- zip packaging

_FIXED_TIME = (1980, 1, 1, 0, 0, 0)


def write_zip(out: BinaryIO, entries: list[tuple[str, bytes | BinaryIO]]) -> None:
    """A zip of the entries in order, with fixed timestamps so equal input gives equal bytes."""
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in entries:
            info = zipfile.ZipInfo(name, date_time=_FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            if isinstance(data, bytes):
                z.writestr(info, data)
                continue
            info.file_size = os.fstat(data.fileno()).st_size
            with z.open(info, "w") as entry:
                shutil.copyfileobj(data, entry)


def zip_entries(entries: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    write_zip(buf, entries)
    return buf.getvalue()


def unzip(data: bytes) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            return [(n, z.read(n)) for n in z.namelist()]
    except (zipfile.BadZipFile, ValueError, EOFError, OSError):
        return None


def unzip_intact(data: bytes) -> list[tuple[str, bytes | None]]:
    """All entries by name; None in place of one that is damaged."""
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        for info in z.infolist():
            # Damage shows as an error of the archive or of its compression, whichever meets it first.
            try:
                out.append((info.filename, z.read(info)))
            except Exception:
                out.append((info.filename, None))
    return out


# ---------------------------------------------------------------- decoding


def fields(buf: bytes) -> Iterator[tuple[int, int, object]]:
    """(field, wire type, value) triples of one message; raises ValueError on bad input."""
    i, n = 0, len(buf)

    def read_varint() -> int:
        nonlocal i
        shift = result = 0
        while True:
            if i >= n:
                raise ValueError("truncated varint")
            b = buf[i]
            i += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                return result
            shift += 7
            if shift > 70:
                raise ValueError("varint too long")

    while i < n:
        key = read_varint()
        field, wire = key >> 3, key & 7
        if wire == VARINT:
            yield field, wire, read_varint()
        elif wire == FIXED64:
            if i + 8 > n:
                raise ValueError("truncated fixed64")
            yield field, wire, struct.unpack("<Q", buf[i:i + 8])[0]
            i += 8
        elif wire == LEN:
            ln = read_varint()
            if i + ln > n:
                raise ValueError("truncated bytes")
            yield field, wire, buf[i:i + ln]
            i += ln
        elif wire == FIXED32:
            yield field, wire, struct.unpack("<I", buf[i:i + 4])[0]
            i += 4
        else:
            raise ValueError(f"unsupported wire type {wire}")


def split_export(body: bytes, field: int = KEYS, part_keys: int = 100_000) -> tuple[dict, list[tuple[bytes, bytes]]]:
    """The header fields of an export body, and one of its lists of keys in parts for ``decode_keys``."""
    if not body.startswith(HEADER):
        raise ValueError("missing export header")
    head, parts, keys = {"start_s": None, "end_s": None, "region": None}, [], []

    def close() -> None:
        if keys:
            parts.append((b"".join(keys), np.fromiter(map(len, keys), np.int32, len(keys)).tobytes()))
            keys.clear()

    for number, wire, value in fields(memoryview(body)[len(HEADER):]):
        if (number, wire) == (field, LEN):
            keys.append(value)
            if len(keys) == part_keys:
                close()
        elif wire == FIXED64 and number in (1, 2):
            head["start_s" if number == 1 else "end_s"] = value
        elif (number, wire) == (3, LEN):
            head["region"] = bytes(value).decode("utf-8")
    close()
    if max(head["start_s"] or 0, head["end_s"] or 0) >= 1 << 63:
        raise ValueError("a time is out of range")
    return head, parts


def varints_at(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The varint at each of the places, and the place after it; ``codes`` ends with a zero that belongs to none."""
    values, at, more = np.zeros(len(at), np.uint64), at.copy(), np.ones(len(at), bool)
    for shift in range(0, 70, 7):
        byte = codes[np.minimum(at, len(codes) - 1)]
        values |= np.where(more, byte & 0x7F, 0).astype(np.uint64) << np.uint64(shift)
        at += more
        more &= byte > 0x7F
        if not more.any():
            return values, at
    raise ValueError("varint too long")


def decode_keys(data: bytes, sizes: bytes) -> tuple[list[bytes | None], dict[str, np.ma.MaskedArray]]:
    """The bytes and the numbers of key messages that stand one after another, with their sizes as int32.

    The reverse of ``encode_keys``: the first field of every key is read at once, then the second, and so on.
    A number that a key lacks is masked.  Raises ValueError on bad input and on numbers beyond 32 bits.
    """
    lengths = np.frombuffer(sizes, np.int32).astype(np.int64)
    ends, codes = np.cumsum(lengths), np.frombuffer(data + b"\0", np.uint8)
    at, n = ends - lengths, len(lengths)
    first, last = np.full(n, -1), np.full(n, -1)
    numbers = {name: np.ma.masked_all(n, np.int64) for name in KEY_NUMBERS.values()}
    rows = np.flatnonzero(at < ends)
    while len(rows):
        tags, start = varints_at(codes, at[rows])
        wire = tags & np.uint64(7)
        if not np.isin(wire, (VARINT, FIXED64, LEN, FIXED32)).all():
            raise ValueError("unsupported wire type")
        sized, plain = wire == LEN, wire == VARINT
        values = np.zeros(len(rows), np.uint64)
        values[sized | plain], start[sized | plain] = varints_at(codes, start[sized | plain])
        if (values[sized] > len(data)).any():
            raise ValueError("truncated bytes")
        stop = start + np.select([wire == FIXED64, wire == FIXED32, sized], [8, 4, np.where(sized, values, 0).astype(np.int64)], 0)
        if (stop > ends[rows]).any():
            raise ValueError("truncated key")
        mine = tags == (1 << 3 | LEN)
        first[rows[mine]], last[rows[mine]] = start[mine], stop[mine]
        for number, name in KEY_NUMBERS.items():
            mine = tags == (number << 3 | VARINT)
            numbers[name][rows[mine]] = values[mine].view(np.int64)
        at[rows] = stop
        rows = rows[stop < ends[rows]]
    zigzag = numbers["days_since_onset"]
    numbers["days_since_onset"] = (zigzag >> 1 & (1 << 63) - 1) ^ -(zigzag & 1)
    if any((column >> 31 != column >> 63).any() for column in numbers.values()):
        raise ValueError("a number of a key is out of range")
    return [None if a < 0 else data[a:b] for a, b in zip(first.tolist(), last.tolist())], numbers


def parse_signature(sig: bytes) -> bytes | None:
    """The first signature's bytes of a signature list."""
    for f, _, v in fields(sig):
        if f == 1:
            for sf, _, sv in fields(bytes(v)):
                if sf == 4:
                    return bytes(sv)
    return None
