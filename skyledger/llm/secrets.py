"""Secret detection and redaction using regex patterns and structural validation of decoded candidates."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.corpus import null_to_empty
from skyledger.llm.credentials import (
    MAX_KEY_BYTES,
    decode_base64,
    match_private_key,
    detect_signing_algorithm,
)
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

MASK = "[REDACTED]"
KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each kind to a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            rf"""({KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
KINDS = (*PATTERNS, "private_key", "signed_token")
# Every finding contains a match for this pattern, so texts without one can skip the full scan.
SECRET_PREFILTER = rf"""(?i:{KEYWORDS})["']? *[:=]|AKIA|[A-Za-z0-9+/_-]{{24}}"""

BASE64 = "[A-Za-z0-9+/_-]"
BASE64_URL = "[A-Za-z0-9_-]"
HEX = "[0-9A-Fa-f]"
# Keys wrap across lines, and the line breaks are escaped when the key is inside a string literal.
LINE_BREAK = r"(?:\s|\\[nr])+"
NEW_LINE = r"(?:\r?\n|\\n)[ \t]*"
LINE_END = r"""[="'\r\n]|\\n|\Z"""
PADDING = re.compile("={0,2}")
# Key files and tokens are often re-encoded, e.g. in a deployment manifest that is itself encoded.
MAX_LAYERS, MIN_WRAPPED_LINE = 3, 60
NON_TEXT_PATTERN = re.compile(r"[\x00-\x08\x0E-\x1F\uFFFD]")
WORD_START = r"(?:(?<![A-Za-z0-9+])|(?<=\\n)|(?<=0x))"
JWT_PATTERN = re.compile(
    rf"(?<!{BASE64_URL})(?=(e[wy]{BASE64_URL}+)\.{BASE64_URL}*\.({BASE64_URL}+))"
)

FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "secret_start": pa.int64(),
            "format": pa.string(),
        }
    )
)


class Finding(NamedTuple):
    """A detected span, in code points. The secret begins at `secret_start`; `format` is the format confirmed by parsing."""

    kind: str
    start: int
    end: int
    secret_start: int
    format: str | None = None


class KeyEncoding(NamedTuple):
    """A binary-to-text key encoding: its alphabet, bits per character, key prefix pattern and decoder."""

    name: str
    digit: str
    bits: int
    opening: str
    decode: Callable[[str], bytes]


KEY_ENCODINGS = (
    KeyEncoding("base64", BASE64, 6, "M[A-I]|b3BlbnNz", decode_base64),
    KeyEncoding(
        "hex",
        HEX,
        4,
        "30|6[fF]70656[eE]",
        lambda digits: bytes.fromhex(digits[: len(digits) // 2 * 2]),
    ),
)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each input row's `doc_id` and its `findings`, sorted by start and then in `KINDS` order.

    Matches for `PATTERNS` are reported without validation. A private key is reported only if its base64 or hex
    decodes to a complete key, and a signed token only if its header parses and is consistent with its signature.
    An encoded block of text containing either is reported in full, with a `format` such as `base64/pkcs8`.
    Null or empty text has no findings. Texts are never truncated and rows are scanned independently, so null
    ids and duplicate rows pass through. Other columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id",
        _apply_to_candidates(find_secrets, FINDINGS_TYPE, []).alias("findings"),
    )


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace each secret in `text` with `mask`, preserving all rows and columns of `docs`.

    Overlapping secrets share one mask, and `n_chars`, if present, is updated to the new length. Rows without
    findings are unchanged, so null text stays null.
    """
    redacted = _apply_to_candidates(
        lambda text: mask_secrets(text, mask), pa.string(), None
    )
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(updates[name], name)
            for name in updates
            if name in docs.columns
        }
    )


def find_secrets(text: str) -> list[Finding]:
    """Return all findings in `text`."""
    findings = [
        *_find_pattern_matches(text),
        *_find_validated_secrets(text, MAX_LAYERS),
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def mask_secrets(text: str, mask: str) -> str:
    """Return `text` with its secrets replaced by `mask`."""
    parts, last_end = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in find_secrets(text)
    ):
        if start >= last_end:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def _apply_to_candidates(
    func: Callable[[str], object], result_type: pa.DataType, default: object
) -> Column:
    """Apply `func` to texts that match the secret prefilter, and return `default` for the rest."""

    @F.arrow_udf(from_arrow_type(result_type))
    def apply(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, SECRET_PREFILTER)
        ).to_pylist():
            results[row] = func(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
        return pa.array(results, result_type)

    return apply(null_to_empty("text"))


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield Finding(kind, *match.span(), match.start(pattern.groups))


def _find_validated_secrets(text: str, max_layers: int) -> Iterator[Finding]:
    """Yield the private keys and signed tokens in `text`, decoding up to `max_layers` of nested encoding."""
    yield from _find_private_keys(text)
    yield from _find_signed_tokens(text)
    for encoding in KEY_ENCODINGS if max_layers else ():
        yield from _find_encoded_secrets(text, encoding, max_layers - 1)


def _find_encoded_secrets(
    text: str, encoding: KeyEncoding, max_layers: int
) -> Iterator[Finding]:
    """Decode each block of long encoded lines and scan it for secrets.

    A short trailing line is included if it contains nothing else and also decodes to text.
    """
    full_line = f"{encoding.digit}{{{MIN_WRAPPED_LINE},}}+"
    last_line = rf"{NEW_LINE}{encoding.digit}++(?={LINE_END})"
    for block in re.finditer(
        rf"(?<!\\){WORD_START}({full_line}(?:{NEW_LINE}{full_line})*+)(?:{last_line})?",
        text,
    ):
        for end in dict.fromkeys((block.end(), block.end(1))):
            decoded = encoding.decode(
                re.sub(NEW_LINE, "", text[block.start() : end])
            ).decode(errors="replace")
            if not NON_TEXT_PATTERN.search(decoded) and (
                finding := next(_find_validated_secrets(decoded, max_layers), None)
            ):
                start = block.start()
                end = PADDING.match(text, end).end()
                yield Finding(
                    finding.kind, start, end, start, f"{encoding.name}/{finding.format}"
                )
                break


def _find_private_keys(text: str) -> Iterator[Finding]:
    for encoding in KEY_ENCODINGS:
        last_end = 0
        for candidate in re.finditer(
            rf"(?={encoding.opening}){WORD_START}(?={encoding.digit}{{40}})", text
        ):
            if candidate.start() >= last_end and (
                finding := _parse_private_key(text, candidate.start(), encoding)
            ):
                last_end = finding.end
                yield finding


def _parse_private_key(text: str, start: int, encoding: KeyEncoding) -> Finding | None:
    """Parse a private key from the encoded lines at `start`, using its length fields to find where it ends in `text`."""
    match_line = re.compile(
        rf"(?:{LINE_BREAK})?({encoding.digit}{{1,{2 * MAX_KEY_BYTES}}})"
    ).match
    lines, pos, n_chars = [], start, 0
    while n_chars * encoding.bits < 8 * MAX_KEY_BYTES and (
        line := match_line(text, pos)
    ):
        pos, n_chars = line.end(), n_chars + len(line[1])
        lines.append((line, n_chars))
    key_match = match_private_key(
        encoding.decode("".join(line[1] for line, _ in lines))
    )
    if not key_match:
        return None
    key_format, key_length = key_match
    key_chars = -(-8 * key_length // encoding.bits)
    end = next(
        line.end() - (chars_read - key_chars)
        for line, chars_read in lines
        if chars_read >= key_chars
    )
    return Finding(
        "private_key", start, PADDING.match(text, end).end(), start, key_format
    )


def _find_signed_tokens(text: str) -> Iterator[Finding]:
    for candidate in JWT_PATTERN.finditer(text):
        if algorithm := detect_signing_algorithm(*candidate.groups()):
            yield Finding(
                "signed_token",
                candidate.start(),
                candidate.end(2),
                candidate.start(),
                algorithm,
            )
