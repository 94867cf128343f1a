"""Detect and redact credentials using only built-in DataFrame functions.

Matches of the three *base* rules are always reported. *Weak* rules match parts of a credential that are
inconclusive alone: a user name, a host, a random-looking string. These are reported only when a
complementary match is nearby in the same *scope*, which is a paragraph or a section of a configuration file.

Texts are scanned map-side. Only the match positions are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillsight.functions.columns import unique_column_name
from tillsight.llm.documents import row_key, join_findings
from tillsight.llm.spans import evaluate_once, replace_spans
from tillsight.llm.tasks import text_or_empty
from tillsight.sources.scratch import materialize, working_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope break"

# Maximum distance, in code points, between two parts of the same credential.
PROXIMITY_WINDOW = 200

REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class DetectionRule:
    """A regex whose leftmost, non-overlapping matches are parts of credentials."""

    name: str
    role: str
    pattern: str
    # A match counts only if this capture group has at least ``shortest`` characters.
    group: int = 0
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/_-]"

BASE_DETECTION_RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    DetectionRule("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, "[0-9a-f]{24,}"),
)

WEAK_DETECTION_RULES = (
    DetectionRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user_?(?:name|id)?|login|(?:client|account|key|app)_?id){_ASSIGNMENT_PATTERN}[A-Za-z0-9@_.+-]{{3,}}",
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        rf"""(?i)(?<![a-z])(?:pwd|pass|passphrase|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    # A run of 20 to 256 characters that mixes digits, lowercase and uppercase letters.
    DetectionRule(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{20}})(?={_BASE64}*[0-9])(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])"
        rf"{_BASE64}{{20,256}}+(?!{_BASE64})={{0,2}}",
    ),
    DetectionRule(
        "endpoint",
        ENDPOINT,
        rf"""(?i)(?<![a-z])(?:[a-z][a-z0-9+]{{1,19}}+://|(?:host|hostname|server|endpoint){_ASSIGNMENT_PATTERN})"""
        r"""[^\s"',;<>]{3,}""",
    ),
)

# A blank line, or a line that contains only a [section] header.
SCOPE_BREAK_RULE = DetectionRule(
    "scope", SCOPE_BREAK, r"\n[ \t\r]*+(?:\[[^\]\n]{1,80}\][ \t\r]*+)?(?=\n)"
)

# Any text that matches a base or weak rule also matches this pattern, so all other texts can be skipped.
_PREFILTER_PATTERN = rf"[:=]|(?<!{_BASE64}){_BASE64}{{20}}"

_ALL_RULES = (*BASE_DETECTION_RULES, *WEAK_DETECTION_RULES, SCOPE_BREAK_RULE)


def scan_secrets(docs: DataFrame, *, reach: int = PROXIMITY_WINDOW) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and exclusive ``end`` in code points.

    A span covers the whole match, including the key of an assignment. Spans are ordered by start, then
    by rule definition order, and spans from different rules may overlap. Every base match is reported.
    A weak secret is reported near an identifier or endpoint, and a weak identifier or endpoint near any secret.

    A null or empty text has no spans. Duplicate rows and rows with a null id each get an output row.
    """
    findings = _find_secret_spans(docs, reach, "spans")
    empty_spans = array().cast(findings.schema["spans"].dataType)
    scanned = join_findings(docs.select("doc_id", "text"), findings)
    return scanned.select("doc_id", coalesce("spans", empty_spans).alias("spans"))


def redact_secrets(
    docs: DataFrame, *, replacement: str = REDACTION, reach: int = PROXIMITY_WINDOW
) -> DataFrame:
    """Replace the spans reported by `scan_secrets` with ``replacement``, preserving all rows and columns.

    Overlapping or adjacent spans are merged first. An ``n_chars`` column, if present, is updated to the
    new text length. Rows without spans are unchanged, including those with a null text.
    """
    spans_col = unique_column_name("_spans", docs)
    with_spans = join_findings(docs, _find_secret_spans(docs, reach, spans_col))
    is_clean = isnull(spans_col)
    text = when(is_clean, col("text")).otherwise(
        replace_spans(text_or_empty(), col(spans_col), replacement)
    )
    redacted = with_spans.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", when(is_clean, col("n_chars")).otherwise(n_chars)
        )
    return redacted.drop(spans_col)


def _find_secret_spans(docs: DataFrame, reach: int, spans_col: str) -> DataFrame:
    """Return the ``key`` and spans of each document that has at least one span."""
    if reach < 1:
        raise ValueError("reach must be positive")
    with working_table(_find_rule_matches(docs), "credential-parts") as matches:
        is_base = col("kind") < len(BASE_DETECTION_RULES)
        reported = matches.filter(is_base).unionByName(
            _filter_corroborated(matches.filter(~is_base), matches, reach)
        )
        spans = transform(
            sort_array(collect_set(struct("start", "kind", "end"))), _with_kind_name
        )
        return materialize(
            reported.groupBy("key").agg(spans.alias(spans_col)), "secrets"
        )


def _with_kind_name(span: Column) -> Column:
    name = lit([rule.name for rule in _ALL_RULES])[span["kind"]]
    return struct(
        name.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _find_rule_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match: document ``key``, ``scope``, rule index (``kind``), ``role`` and position."""
    candidate_docs = docs.filter(col("text").rlike(_PREFILTER_PATTERN))
    texts = candidate_docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    *candidates, scope_breaks = map(_match_lengths_and_gaps, range(len(_ALL_RULES)))
    match_array = evaluate_once(
        concat(*candidates),
        lambda hits: when(size(hits) > 0, concat(hits, scope_breaks)),
    )
    matches = texts.select("key", inline(match_array))

    # A match's end offset is the running total of gap and match lengths for its rule.
    rule_window = (
        Window.partitionBy("key", "kind")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("gap") + col("length")).over(rule_window)
    with_offsets = matches.distinct().repartition("key").withColumn("end", end)
    role = lit([rule.role for rule in _ALL_RULES])[col("kind")]
    with_offsets = with_offsets.filter("long_enough").withColumns(
        {"start": col("end") - col("length"), "role": role}
    )

    doc_window = Window.partitionBy("key").orderBy("start")
    scoped = with_offsets.withColumn(
        "scope", count_if(col("role") == SCOPE_BREAK).over(doc_window)
    )
    return scoped.filter(col("role") != SCOPE_BREAK).select(
        "key", "scope", "kind", "role", "start", "end"
    )


def _match_lengths_and_gaps(number: int) -> Column:
    """Return the length of each match, and of the gap before it, for the rule at index ``number``."""
    rule = _ALL_RULES[number]
    pattern = lit(rule.pattern)

    def build_match_struct(pair: Column, match_index: Column) -> Column:
        captured = (
            regexp_extract(pair["match"], rule.pattern, rule.group)
            if rule.group
            else pair["match"]
        )
        return struct(
            lit(number).alias("kind"),
            match_index.alias("turn"),
            length(pair["gap"]).alias("gap"),
            length(pair["match"]).alias("length"),
            (length(captured) >= rule.shortest).alias("long_enough"),
        )

    pairs = arrays_zip(
        regexp_extract_all("text", pattern, 0).alias("match"),
        split("text", pattern).alias("gap"),
    )
    return transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match_struct
    )


def _filter_corroborated(
    weak_matches: DataFrame, all_matches: DataFrame, reach: int
) -> DataFrame:
    """Keep weak matches with a complementary match within ``reach`` in the same scope. May return duplicates.

    This is a range join on bins of ``reach`` code points. Matches of one rule do not overlap, so the
    number of matches per bin is bounded regardless of how many the document has.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / reach)
        last_bin = floor((col("end") + margin) / reach)
        return df.withColumn("stretch", explode(sequence(first_bin, last_bin)))

    join_key = struct("key", "scope", "stretch")
    other_matches = explode_bins(all_matches, 0).select(
        join_key.alias("place"), struct("role", "start", "end").alias("other")
    )
    distance = greatest(
        col("start") - col("other.end"), col("other.start") - col("end")
    )
    is_complementary = (col("role") == SECRET) != (col("other.role") == SECRET)
    # Exclude overlapping matches: they come from the same string, such as a URL and its random-looking path.
    join_condition = (
        (join_key == col("place")) & is_complementary & distance.between(0, reach)
    )
    return (
        explode_bins(weak_matches, reach)
        .join(other_matches, join_condition, "left_semi")
        .drop("stretch")
    )
