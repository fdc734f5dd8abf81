"""URL allow/block filtering based on site rules and glob patterns."""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import split_batches
from cohortkit.llm.frames import broadcast_model
from cohortkit.llm.wildcards import Glob, WildcardAutomaton, escape_glob

CHUNK_BYTES = 4 << 20

Verdict = Literal["allow", "block"]

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_USER_AND_PORT = re.compile(r"^.*@|\.?(:[0-9]*)?\Z", re.DOTALL)
_VERDICT_SCHEMA = "page_id bigint, host string, path string, rule string, verdict string, pattern string"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block paths starting with ``path`` on a host and all of its subdomains."""

    verdict: Verdict
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[Glob]:
        suffixes = [escape_glob(self.path) + "**"] if self.path else ["", "/**"]
        return [
            Glob(prefix + escape_glob(self.host) + suffix)
            for prefix in ("", "*.")
            for suffix in suffixes
        ]


@dataclass(frozen=True)
class PatternRule:
    """Allow or block canonical URLs that match a case-insensitive ``Glob`` pattern."""

    verdict: Verdict
    pattern: str


# Block gambling, pharma, adult, ad and spam hosts, non-content pages, downloads and session URLs.
DEFAULT_PATTERNS = tuple(PatternRule("block", pattern) for pattern in r"""
        *casino*/** *poker*/** *betting*/** *-bets.*/** *-bets-*/** *jackpot*/**
        *-pills.*/** *-pills-*/** *viagra*/** *payday-loan*/**
        *porn*/** *xxx*/** *.adult/** adult-*/** *.adult-*/**
        ads.*/** *.ads.*/** ads-*/** *.ads-*/** *adserver*/** *spam-*/** *link-farm*/**
        */wp-admin/** */wp-login.php** */cgi-bin/** */login */login\?** */cart/** */checkout/**
        */**.exe */**.apk */**.iso */**.torrent */**.zip
        **\?**sessionid=** **\?**phpsessid=**
    """.split())


def classify_urls(
    pages: DataFrame,
    sites: Sequence[SiteRule] = (),
    patterns: Sequence[PatternRule] = DEFAULT_PATTERNS,
    default: Verdict = "allow",
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allowed or blocked.

    Returns page_id, host, path, rule, verdict and pattern. The host runs from the first "://" to
    the next "/", "?" or "#", with ASCII letters lowercased. The path follows, up to "?" or "#".

    The longest matching site rule takes precedence and is reported in ``rule``, with ties broken
    by input order. If none matches, the verdict comes from the first of ``patterns`` to match the
    ``canonical_url``, falling back to ``default``. ``pattern`` reports the first matching pattern
    even when a site rule overrides it.

    A null URL or one without "://" has an empty host and path. Rows are classified independently,
    so null or duplicate IDs have no effect. URLs are never truncated, extra columns are ignored,
    and empty input produces an empty result.
    """
    sorted_sites = sorted(sites, key=lambda site: -len(site.name))
    site_by_glob = [site for site in sorted_sites for _ in site.globs()]
    site_globs = [glob for site in sorted_sites for glob in site.globs()]
    pattern_globs = [Glob(rule.pattern, ignore_case=True) for rule in patterns]
    automata = broadcast_model(
        pages.sparkSession, [*map(WildcardAutomaton, (site_globs, pattern_globs))]
    )
    site_names = pa.array([*(site.name for site in site_by_glob), None], pa.string())
    site_verdicts = pa.array(
        [*(site.verdict for site in site_by_glob), None], pa.string()
    )
    pattern_names = pa.array([*(rule.pattern for rule in patterns), None], pa.string())
    pattern_verdicts = pa.array([*(rule.verdict for rule in patterns), default])

    def classify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site_matcher, pattern_matcher = automata.value
        for batch in split_batches(batches, "path", CHUNK_BYTES):
            url_parts = list(
                zip(*(batch[name].to_pylist() for name in ("host", "path", "query")))
            )
            site_idx = site_matcher.first_match(
                [host + path for host, path, _ in url_parts]
            )
            pattern_idx = pattern_matcher.first_match(
                [canonical_url(*url) for url in url_parts]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("page_id", "host", "path")},
                    "rule": site_names.take(site_idx),
                    "verdict": site_verdicts.take(site_idx).fill_null(
                        pattern_verdicts.take(pattern_idx)
                    ),
                    "pattern": pattern_names.take(pattern_idx),
                }
            )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    return pages.select(
        F.col("page_id").cast("bigint"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    ).mapInArrow(classify_batches, _VERDICT_SCHEMA)


def canonical_url(host: str, path: str, query: str) -> str:
    """Return a normalized ``host/path?query`` so that obfuscated URLs still match patterns.

    Strips the user info, port and trailing dot from the host, decodes percent escapes, and
    resolves empty and dot segments in the path.
    """
    segments: list[str] = []
    *directories, filename = unquote(path).split("/")
    if filename in (".", ".."):
        directories = [*directories, filename]
        filename = ""
    for directory in directories:
        if directory == "..":
            del segments[-1:]
        elif directory not in ("", "."):
            segments.append(directory)
    return "/".join(
        [unquote(_USER_AND_PORT.sub("", host)), *segments, filename]
    ) + unquote(query)
