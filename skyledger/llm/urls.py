"""URL allowlist and blocklist filtering, with all rules matched in a single pass over each URL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import ascii_lower, null_to_empty
from skyledger.llm.wildcards import GlobAutomaton
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches hosts and paths that may need normalization.
NORMALIZATION_PREFILTER = r"[%@:\\]|//|\./|/\.|[^.]\.+$"


@dataclass(frozen=True)
class UrlRule:
    """Assigns a verdict to URLs whose canonical form ("." + host + path) matches any of `globs`."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def build_site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Rules from pairs of a verdict and a site such as `example.com/en/`, the longest site first.

    A site covers its host and all subdomains, and every path that starts with its own.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda pair: -len(pair[1])):
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", site)
        rules.append(
            UrlRule(
                site,
                verdict,
                (
                    (f"*.{escaped}**",)
                    if "/" in site
                    else _expand_host_glob(f"*.{escaped}")
                ),
            )
        )
    return rules


def build_host_word_rule(verdict: str, word: str) -> UrlRule:
    """Build a rule for hosts containing `word` between dots or hyphens, so `bets` does not match `alphabets.org`."""
    host_globs = (f"*{before}{word}{after}*" for before in ".-" for after in ".-")
    return UrlRule(
        word,
        verdict,
        tuple(
            glob for host_glob in host_globs for glob in _expand_host_glob(host_glob)
        ),
    )


def build_file_type_rule(verdict: str, extension: str) -> UrlRule:
    """Build a rule for paths that end in a dot followed by `extension`."""
    return UrlRule(f"*.{extension}", verdict, (f"*/**.{extension}",))


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, the first matching `rule` and its `verdict` for each input row.

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and fragment.
    Both are empty if the URL is null or has no `://`. If no rule matches, `rule` is null and the verdict
    comes from `resolved_rule`, the first rule to match after `normalize_url`, falling back to `default`.
    URLs are matched in full and rows are evaluated independently, so null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    rule_names = pa.array(
        [rule.name for rule in rules for _ in rule.globs], pa.string()
    )
    verdicts = pa.array(
        [rule.verdict for rule in rules for _ in rule.globs], pa.string()
    )

    @F.arrow_udf("rule string, verdict string, resolved_rule string")
    def match_rules(urls: pa.Array) -> pa.Array:
        raw_matches = automaton.first_match(urls)
        candidates = np.flatnonzero(
            (raw_matches < 0)
            & pc.match_substring_regex(urls, NORMALIZATION_PREFILTER).to_numpy(False)
        )
        matches = raw_matches.copy()
        if len(candidates):
            candidate_urls = urls.take(candidates).cast(pa.large_binary()).to_pylist()
            normalized_urls = pa.array(
                [normalize_url(url.decode(errors="replace")) for url in candidate_urls]
            )
            matches[candidates] = automaton.first_match(normalized_urls)
        fields = {
            "rule": rule_names.take(pa.array(raw_matches, mask=raw_matches < 0)),
            "verdict": verdicts.take(pa.array(matches, mask=matches < 0)).fill_null(
                default
            ),
            "resolved_rule": rule_names.take(
                pa.array(matches, mask=matches == raw_matches)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    host, path = (
        F.regexp_extract(null_to_empty("url"), HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_df = pages_df.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed_df.withColumn(
        "outcome", match_rules(F.concat(F.lit("."), "host", "path"))
    ).select(*parsed_df.columns, "outcome.*")


def normalize_url(canonical_url: str) -> str:
    """Normalize a URL in canonical form ("." + host + path).

    Strips user info, the port and trailing dots from the host, decodes percent escapes, converts
    backslashes to slashes, and resolves empty and dot segments.
    """
    authority, _, path = canonical_url[1:].replace("\\", "/").partition("/")
    host = (
        unquote(re.sub(r":\d*\Z", "", authority.rpartition("@")[2])).lower().rstrip(".")
    )
    segments = unquote(path).split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment not in ("", "."):
            resolved_segments.append(segment)
    is_directory = segments[-1] in ("", ".", "..")
    return "/".join([f".{host}", *resolved_segments]) + "/" * is_directory


def _expand_host_glob(host_glob: str) -> tuple[str, str]:
    return host_glob, f"{host_glob}/**"
