"""Structural validation of private keys and signed tokens to rule out false positives."""

from __future__ import annotations

import base64
import json
import re

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

OPENSSH_MAGIC = b"openssh-key-v1\0"
# Keys are not nested deeper than this, and a two-byte DER length covers the largest of them.
MAX_DEPTH, MAX_KEY_BYTES = 8, 4 + 0xFFFF

# One-letter codes for DER tags: integer, bit string, octet string, null, object id, sequence, context tags 0 and 1.
DER_TAG_CODES = {
    0x02: "i",
    0x03: "b",
    0x04: "o",
    0x05: "n",
    0x06: "d",
    0x30: "S",
    0xA0: "X",
    0xA1: "X",
    0x81: "x",
}
# Private key structures defined by RFC 8017, 5915, 5958 and OpenSSL. Angle brackets enclose an element's children.
KEY_STRUCTURE_PATTERNS = {
    "pkcs1": r"S<i{9}(S<.*>)?>",
    "dsa": r"S<i{6}>",
    "sec1": r"S<io(X<.*>)?>",
    "pkcs8": r"S<iS<d.*>o(X<.*>)?x?>",
    "encrypted_pkcs8": r"S<S<dS<.*>>o>",
}
# Valid signature lengths in bytes for the RFC 7518 and 8037 algorithms. RSA signatures are as long as the key.
SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **{
        f"{padding}{bits}": range(128, 2049)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that cannot form a byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def match_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the format and length of the private key at the start of `data`, or None if there is no match."""
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh", _find_openssh_key_end(data)
        shape, end = _parse_der_element(data, 0, len(data), MAX_DEPTH)
    except ValueError:
        return None
    return next(
        (
            (name, end)
            for name, pattern in KEY_STRUCTURE_PATTERNS.items()
            if re.fullmatch(pattern, shape)
        ),
        None,
    )


def detect_signing_algorithm(header: str, signature: str) -> str | None:
    """Return the algorithm declared in a JWT header if the signature length is valid for it, otherwise None."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        return (
            algorithm
            if len(decode_base64(signature)) in SIGNATURE_BYTES[algorithm]
            else None
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return None


def _parse_der_element(
    data: bytes, start: int, limit: int, max_depth: int
) -> tuple[str, int]:
    """Return the structure string and end offset of the DER element at `start`. Nested lengths must add up exactly."""
    if start + 2 > limit or not max_depth:
        raise ValueError("no element")
    tag = data[start]
    length = data[start + 1]
    offset = start + 2
    if length in (0x81, 0x82):
        n_length_bytes = length - 0x80
        length = int.from_bytes(data[offset : offset + n_length_bytes])
        offset = offset + n_length_bytes
    elif length >= 0x80:
        raise ValueError("no length that a key has")
    end = offset + length
    if end > limit:
        raise ValueError("longer than its parent")
    tag_code = DER_TAG_CODES.get(tag, "u")
    is_constructed = tag & 0x20
    if not is_constructed:
        return tag_code, end
    children = []
    while offset < end:
        child, offset = _parse_der_element(data, offset, end, max_depth - 1)
        children.append(child)
    return f"{tag_code}<{''.join(children)}>", end


def _find_openssh_key_end(data: bytes) -> int:
    """Return the offset after the cipher, KDF name, KDF options, key count, public key and private key fields."""
    offset = len(OPENSSH_MAGIC)
    for is_string in (True, True, True, False, True, True):
        length_or_count = int.from_bytes(data[offset : offset + 4])
        offset += 4 + length_or_count * is_string
        if offset > len(data) or not (is_string or length_or_count == 1):
            raise ValueError("not one whole key")
    return offset
