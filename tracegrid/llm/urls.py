"""URL allow and block rules, with all wildcard patterns matched by one automaton in a single pass over each URL."""

import posixpath
import re
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracegrid.llm.shipping import broadcast_model
from tracegrid.llm.wildcards import WildcardAutomaton, escape

Verdict = Literal["allow", "block"]

MAX_AUTOMATON_BYTES = 64 * 1024 * 1024
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Words that mark a host as advertising, adult, gambling or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """A glob rule matched against the canonical URL: a dot, the host and the path, e.g. ``.www.example.org/en/7``.

    The matching rule with the highest ``priority`` applies. On a tie, block rules take precedence.
    """

    verdict: Verdict
    pattern: str
    name: str | None = None
    priority: int = 0


def build_site_rule(verdict: Verdict, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a path prefix on a host and its subdomains. Priority is the combined host and path length."""
    if not path.startswith("/"):
        raise ValueError(f"A rule's path must start with a slash: {path!r}")
    name = host.translate(_ASCII_LOWER) + path
    return UrlRule(verdict, f"*.{escape(name)}**", name, priority=len(name))


def build_host_word_rules(words: Iterable[str] = BLOCKED_HOST_WORDS) -> list[UrlRule]:
    """Build unnamed rules that block hosts with one of ``words`` between dots or hyphens. Site rules override them."""
    return [UrlRule("block", f"*[.-]{escape(word)}[.-]**") for word in words]


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _normalize_url(canonical_url: str) -> str:
    """Strip the userinfo, port and trailing host dot, decode percent escapes, and resolve dot segments."""
    host, _, path = canonical_url[1:].partition("/")
    host = re.sub(r":[0-9]*\Z", "", host.rpartition("@")[2]).rstrip(".")
    path = "/" + unquote(path).lstrip("/")
    return f".{host}{posixpath.normpath(path).rstrip('/')}{'/' * path.endswith(('/', '/.', '/..'))}"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: Verdict = "allow",
    resolve: bool = False,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``verdict``, and the applied rule's name (``rule``) and ``pattern``.

    A ``url`` that matches no rule gets the ``default`` verdict. One that is null or lacks ``://`` has an empty host and
    path. With ``resolve``, URLs such as ``a.net:80/x/../%64e/`` are normalized before matching. Rows are processed
    independently, with no shuffle. Raises ``ValueError`` if the rules' masks exceed ``MAX_AUTOMATON_BYTES``.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != "block")
    )
    automaton = WildcardAutomaton([rule.pattern for rule in sorted_rules])
    if automaton.nbytes > MAX_AUTOMATON_BYTES:
        raise ValueError(
            f"These rules take {automaton.nbytes} bytes per worker; join long lists of hosts instead."
        )
    outcomes = [(rule.name, rule.verdict, rule.pattern) for rule in sorted_rules] + [
        (None, default, None)
    ]
    fields = ["rule", "verdict", "pattern"]
    broadcast_rules = broadcast_model(
        pages.sparkSession,
        (automaton, pa.array(outcomes, pa.struct(dict.fromkeys(fields, pa.string())))),
    )

    @F.arrow_udf("rule string, verdict string, pattern string")
    def match_rules(urls: pa.Array) -> pa.Array:
        matcher, results = broadcast_rules.value
        texts = [_normalize_url(url) if resolve else url for url in urls.to_pylist()]
        return results.take(matcher.first_match(texts) % len(results))

    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    outcome = match_rules(F.concat(F.lit("."), "host", "path"))
    return parsed.withColumns({name: outcome[name] for name in fields})
