"""Filter URLs with rules indexed by their rarest literal token, using only DataFrame functions.

Each rule has a regex and a set of tokens that any matching URL must contain. The rule is indexed
by the token that occurs in the fewest URLs. An equi-join on tokens finds a few candidate rules per
URL, and only their regexes are evaluated, regardless of the total number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillgate import storage
from tillgate.llm import frames

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
# Catch-all join key: added to every URL and used to index rules with no complete token.
_ANY_URL = ""
# Rules match against host + this delimiter + path + query. No URL component can contain it.
_HOST_END = "#"


def site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from ``host``, ``path`` and ``verdict``. They override wildcard rules.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. Its name is
    host plus path. A null path is treated as empty; rules with a null host or verdict are dropped.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    literal = F.concat(host, F.lit(_HOST_END), path)
    return rules.select(
        F.concat(host, path).alias("name"),
        F.lit(True).alias("is_site"),
        "verdict",
        F.concat(F.lit(rf"\A(?:[^{_HOST_END}]*\.)?"), _escape_regex(literal)).alias(
            "regex"
        ),
        _extract_complete_tokens(F.concat(literal, F.lit("*"))).alias("tokens"),
    ).dropna()


def wildcard_rules(rules: DataFrame) -> DataFrame:
    """Compile wildcard rules from ``pattern`` and ``verdict``, dropping null and empty patterns.

    A pattern matches anywhere in the host, path and query, ignoring ASCII case, and ``*`` matches
    any text. A match cannot start or end inside an alphanumeric token unless the pattern has a
    ``*`` at that end: ``casino`` matches ``casino-win.org`` but not ``occasino.org``.
    """
    pattern = _ascii_lower(F.nullif("pattern", F.lit("")))
    literals = F.filter(F.split(pattern, r"\*"), lambda literal: literal != "")
    body = F.array_join(
        F.transform(literals, lambda literal: _escape_regex(literal)), ")(?>.*?"
    )
    body_with_delimiter = F.regexp_replace(body, r"(\\[/?])", f"{_HOST_END}?$1")
    # Atomic groups commit to each literal's first match, preventing catastrophic backtracking.
    regex = F.concat(
        F.lit(r"(?is)\A(?>.*?"),
        F.when(pattern.rlike(r"\A[a-z0-9]"), "(?<![a-z0-9])").otherwise(""),
        body_with_delimiter,
        F.when(pattern.rlike(r"[a-z0-9]\z"), "(?![a-z0-9]))").otherwise(")"),
    )
    return rules.select(
        F.col("pattern").alias("name"),
        F.lit(False).alias("is_site"),
        "verdict",
        regex.alias("regex"),
        _extract_complete_tokens(pattern).alias("tokens"),
    ).dropna()


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row.

    ``rules`` is a union of compiled rules. ``rule`` names the longest matching site rule and
    ``pattern`` the longest matching wildcard rule; ties go to blocking rules. The verdict comes
    from the site rule, falling back to the wildcard rule and then to ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``,
    has an empty host and path. Duplicate rows and null ids are evaluated normally, and long URLs
    are not truncated. Input columns with the same name as an output column are overwritten.
    Verdicts are joined back on both id and URL to avoid skew from a hot host or URL.
    """
    url = F.coalesce(frames.field(url_col), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    rows = (
        frames.packed(pages)
        .withColumns({"host": _ascii_lower(host), "path": path})
        .withColumn("target", F.concat("host", F.lit(_HOST_END), "path", query))
        .withColumn("spread", F.xxhash64(frames.field(id_col)))
    )
    priority = F.struct(F.length("name"), F.col("verdict") == BLOCK, "name", "verdict")
    best_matches = (
        candidates(rows.select("spread", "target"), rules)
        .filter(F.regexp_instr("target", "regex") > 0)
        .groupBy("spread", "target")
        .agg(
            F.max(F.when(F.col("is_site"), priority)).alias("site"),
            F.max(F.when(~F.col("is_site"), priority)).alias("wildcard"),
        )
    )
    return frames.unpack_rows(
        rows.join(best_matches, ["spread", "target"], "left"),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("site.name"),
            "verdict": F.coalesce("site.verdict", "wildcard.verdict", F.lit(default)),
            "pattern": F.col("wildcard.name"),
        },
    )


def candidates(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules indexed by any token in its ``target``.

    Token frequencies are computed over all targets. The index is broadcast if it passes a size
    check; otherwise a regular join is used.
    """
    tokens = F.array_append(
        _extract_complete_tokens(F.translate("target", "*", " ")), _ANY_URL
    )
    target_tokens = targets.withColumn("token", F.explode(tokens))
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _ANY_URL}
    )
    rule_vocabulary = storage.prepare_lookup_table(
        rule_tokens.select("token").distinct()
    )
    frequencies = (
        target_tokens.join(rule_vocabulary, "token", "semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy("name", "is_site", "verdict", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return target_tokens.join(storage.prepare_lookup_table(index), "token")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"(\p{Punct})", r"\\$1")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Return the distinct ASCII alphanumeric tokens that are not adjacent to a ``*``."""
    token_regex = F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(pattern), token_regex, 0))
