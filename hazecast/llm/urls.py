"""Allow or block pages using glob rules on the URL host and path."""

import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import Ragged
from hazecast.llm.tasks import Columns, map_blocks
from hazecast.llm.wildcards import WildcardAutomaton, escape_glob

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Limit on URL bytes times state words per block, so a block's automaton states fit in CPU cache.
_BLOCK_WORK_BUDGET = 1 << 21


@dataclass(frozen=True)
class Rule:
    """A rule that assigns `verdict` to URLs whose concatenated host and path match any of `globs`."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def site_rules(sites: Iterable[tuple[str, str]]) -> list[Rule]:
    """Rules for pairs such as `("block", "example.com/en/")`, the longest site first.

    Each fits its host and all subdomains, if the path starts with its own. Of equally long ones,
    that which is given first comes first.
    """
    rules = []
    for verdict, site in sorted(sites, key=lambda pair: -len(pair[1])):
        host, slash, path = site.partition("/")
        paths = [escape_glob(slash + path) + "**"] if slash else ["", "/**"]
        hosts = [prefix + escape_glob(host.lower()) for prefix in ("", "*.")]
        rules.append(
            Rule(
                site,
                verdict,
                tuple(
                    host_glob + path_glob for host_glob in hosts for path_glob in paths
                ),
            )
        )
    return rules


def host_word_rule(name: str, words: Iterable[str]) -> Rule:
    """Build a rule blocking hosts that contain any of `words` as a token.

    The word must start the host or follow a dot or hyphen, and be followed by a dot or hyphen.
    """
    globs = (
        f"{prefix}{escape_glob(word)}[.-]**"
        for word in words
        for prefix in ("", "*[.-]")
    )
    return Rule(name, BLOCK, tuple(globs))


# Hostname keywords for site categories that are commonly excluded from training corpora.
UNWANTED_HOST_WORDS = {
    "adult": ("adult", "escort", "porn", "xxx"),
    "gambling": ("bets", "betting", "casino", "poker", "slots"),
    "pharmacy": ("cialis", "pills", "viagra"),
    "advertising": ("ads", "adserver", "spam", "tracker"),
}
UNWANTED_HOSTS = tuple(
    host_word_rule(name, words) for name, words in UNWANTED_HOST_WORDS.items()
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = UNWANTED_HOSTS,
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the first matching `rule` and a `verdict` for each `url`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased; the path
    continues to `?` or `#`. Both are empty if the URL is null or has no `://`. If no rule matches,
    `rule` is null and the verdict is `default_verdict`. Each row is classified independently on
    its untruncated URL, so duplicate rows and null ids are preserved. No shuffle is required.
    """
    automaton = WildcardAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = [(rule.name, rule.verdict) for rule in rules for _ in rule.globs]
    rule_names, verdicts = np.array([*outcomes, (None, default_verdict)], object).T

    def classify_block(block: pa.RecordBatch) -> Columns:
        glob_idx = automaton.first_match(Ragged.of_bytes(block["text"]))
        passthrough_cols = {name: block[name] for name in ("page_id", "host", "path")}
        return passthrough_cols | {
            "rule": rule_names[glob_idx],
            "verdict": verdicts[glob_idx],
        }

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    url_parts = pages.select(
        F.col("page_id").cast("long"), host.alias("host"), path.alias("path")
    )
    return map_blocks(
        url_parts.withColumn("text", F.concat("host", "path")),
        classify_block,
        "page_id long, host string, path string, rule string, verdict string",
        max(_BLOCK_WORK_BUDGET // automaton.n_words, 1),
    )
