"""Point-in-time filtering of captured pages, using the blocklists and allowlists in effect at fetch time.

A list is a change log of dated entries ``(list_name, kind, pattern, action, listed_on, expires_on)``:

- ``kind`` is ``domain`` (a host and its subdomains), ``path`` (a path and its subpaths on one host) or ``url``.
- ``action`` is ``block``, ``allow``, or ``remove``, which ends the list's previous entry for the pattern.
- An entry is valid from the start of ``listed_on``, in UTC, until the next entry or the start of ``expires_on``.

URL matching ignores the scheme, user info, port, fragment, trailing slashes and host case. Implemented in pure
Spark SQL.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    date_from_unix_date,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    unix_micros,
    when,
)

from txnlake.operators.joins import (
    join_on_values,
    look_up,
    materialize_lookup_with_metrics,
)

# Kinds are ordered from least to most specific, and actions from lowest to highest precedence.
RULE_KINDS = ("domain", "path", "url")
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^?#]*)(\?[^#]+)?"
_MICROS_PER_DAY = 86_400_000_000


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the change log to validity intervals ``(kind, target, list_name, action, valid_from, valid_to)``.

    A null ``valid_to`` is open-ended, and intervals for the same list and target never overlap. Same-day entries are
    deduplicated by highest-precedence action, then latest expiry, so there is at most one interval per day however
    often a target is reported. Entries without a date, a host or a known kind and action are ignored. A null list name
    is treated as a separate list.
    """
    host, path, query = _parse_url(col("pattern"))
    kind = col("kind")
    target = when(kind == "domain", host).when(kind == "path", concat(host, path))
    valid_entries = entries.filter(
        kind.isin(*RULE_KINDS) & col("action").isin(*ACTIONS) & (host != "")
    ).select(
        "kind",
        target.otherwise(concat(host, path, query)).alias("target"),
        "list_name",
        col("listed_on").alias("valid_from"),
        struct(
            _rank("action", ACTIONS), col("expires_on").isNull(), "expires_on", "action"
        ).alias("entry"),
    )
    rule_keys = ["kind", "target", "list_name"]
    daily_entries = (
        valid_entries.dropna(subset="valid_from")
        .groupBy(*rule_keys, "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*rule_keys).orderBy("valid_from")
    )
    valid_to = least(next_valid_from, "entry.expires_on").alias("valid_to")
    intervals = daily_entries.select(*rule_keys, "entry.action", "valid_from", valid_to)
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate each capture with the ``rule`` in effect for its ``url`` at ``fetched_at``, and a ``kept`` flag.

    The most specific active rule takes precedence: by kind, then by target length. Ties go to ``block``, then to the
    list name that sorts last. Captures with no matching rule are kept, including those with a null URL, a null
    timestamp or no host. Every input row is returned once, including duplicates, and input columns named ``rule`` or
    ``kept`` are replaced.

    Each capture is looked up by its parent domains and path prefixes, up to the maximum rule depth, so even very long
    URLs are cheap. The lookups are equi-joins, so adaptive query execution can split skewed keys.
    """
    intervals, max_depths = materialize_lookup_with_metrics(
        build_validity_intervals(entries),
        labels=_max_segment_count("domain", r"\."),
        folders=_max_segment_count("path", "/"),
    )
    epoch_days = floor(
        unix_micros(col("fetched_at").cast("timestamp")) / _MICROS_PER_DAY
    ).cast("int")
    keyed_captures = captures.select(
        "url", date_from_unix_date(epoch_days).alias("day"), struct("*").alias("row")
    )

    join_keys = _explode_join_keys(
        keyed_captures.select("url", "day"),
        max_depths["labels"] or 1,
        max_depths["folders"] or 1,
    )
    matches = join_on_values(join_keys, intervals, ["kind", "target"])
    active_matches = matches.filter(
        "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    )
    precedence = struct(
        _rank("kind", RULE_KINDS),
        length("target"),
        _rank("action", ACTIONS),
        "list_name",
    )
    effective_rules = active_matches.groupBy("url", "day").agg(
        max_by(struct(*intervals.columns), precedence).alias("rule")
    )

    is_kept = ~col("rule.action").eqNullSafe("block")
    annotated_row = col("row").withField("rule", col("rule")).withField("kept", is_kept)
    return (
        look_up(keyed_captures, effective_rules, ["url", "day"], "left")
        .select(annotated_row.alias("row"))
        .select("row.*")
    )


def _parse_url(url: Column) -> tuple[Column, Column, Column]:
    host, path, query = (
        regexp_extract(rtrim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return btrim(lower(host), lit(".")), rtrim(path, lit("/")), query


def _rank(col_name: str, ordered_values: tuple[str, ...]) -> Column:
    return array_position(lit(list(ordered_values)), col(col_name))


def _max_segment_count(kind: str, separator: str) -> Column:
    return F.max(when(col("kind") == kind, size(split("target", separator))))


def _explode_join_keys(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each capture into one row per ``(kind, target)`` join key that a matching rule could have."""
    host, path, query = _parse_url(col("url"))
    parsed = captures.select(
        "*", host.alias("host"), path.alias("path"), query.alias("query")
    ).selectExpr(
        "*",
        r"split(host, '\\.') AS labels",
        "split(concat(host, path), '/') AS folders",
    )
    targets_expr = f"""concat(
        transform(sequence(1, least(size(labels), {max_labels})), n -> ('domain', array_join(slice(labels, -n, n), '.'))),
        transform(sequence(1, least(size(folders), {max_segments})), n -> ('path', array_join(slice(folders, 1, n), '/'))),
        array(('url', concat(host, path, query)))
    )"""
    return parsed.selectExpr(
        *captures.columns, f"inline({targets_expr}) AS (kind, target)"
    )
