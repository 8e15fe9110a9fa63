"""Secret scanning that links the parts of a credential by proximity.

A username, host or four-letter password is inconclusive alone, but together they grant access to a
database. Such weak candidates are reported only when a complementary match is nearby.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from playtrace.llm.documents import bind, doc_id, text
from playtrace.sinks.workspace import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


class CredentialPattern(NamedTuple):
    """Detection rule for one kind of span. Its matches are leftmost and non-overlapping."""

    kind: str
    role: str
    pattern: str
    # Complementary roles. Two matches can be linked if each lists the other's role here.
    needs: tuple[str, ...]
    # Validation regex. A match that fails it is dropped, but its text is still consumed.
    must_hold: str = ""
    # Literal prefilter. The pattern cannot match without this substring, so it is skipped if absent.
    cue: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_ANY_VALUE = r"""[^\s"',;]+"""
_BASE64 = r"[A-Za-z0-9+/_-]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}+",
        needs=(IDENTIFIER, ENDPOINT),
        must_hold=rf"^[A-Za-z_]+{_ASSIGNMENT}{_VALUE}{{6}}",
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", needs=(SECRET,), cue="AKIA"
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{24,}", needs=(IDENTIFIER, ENDPOINT)),
)
WEAK_SECRET_PATTERNS = (
    CredentialPattern(
        "weak_password",
        SECRET,
        rf"(?i)p(?:(?<![a-z].)(?:wd|in|ass|assphrase){_ASSIGNMENT}|assw(?:or)?d{_ASSIGNMENT}(?!{_VALUE}{{6}}))"
        + _ANY_VALUE,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "url_login",
        SECRET,
        r"(?<=://)[^\s/:@]+:[^\s/@]+(?=@)",
        needs=(ENDPOINT,),
        cue="://",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"{_BASE64}{{32,}}={{0,2}}",
        needs=(IDENTIFIER,),
        must_hold=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
)
CONTEXT_PATTERNS = (
    CredentialPattern(
        "session_access", IDENTIFIER, r"A(?:SIA|IDA|ROA)[A-Z0-9]{16,}", needs=(SECRET,)
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        r"(?i)(?<![a-z])(?:user(?:name|[_\x20]?id)?|uid|login|(?:client|app|account)_?s?id)"
        + _ASSIGNMENT
        + _ANY_VALUE,
        needs=(SECRET,),
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""[a-z][a-z0-9+]{1,15}://[^\s/"'<>,;]+""",
        needs=(SECRET,),
        cue="://",
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}{_ANY_VALUE}",
        needs=(SECRET,),
    ),
)
# A scope ends at a blank line, before an INI section header, or before a YAML document separator.
_SCOPE_END = CredentialPattern("scope_end", "", r"\n(?=[\x20\t\r]*\n|\[|---)", needs=())
_ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_SECRET_PATTERNS, *CONTEXT_PATTERNS, _SCOPE_END)


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Return `doc_id` and the credential `spans` for each row of `docs`.

    A span has `kind`, `start` and `end` (code points, end exclusive), `role`, its `scope` index, and
    `linked`: whether the same scope has a complementary match at most `reach` code points away.
    Strong matches are always reported, the others only if linked. Spans are ordered by start, then
    by kind as listed in this module.

    Null and empty texts have no spans. Each row is scanned in full and independently, so duplicate
    rows and null ids get their own results. Empty input returns an empty DataFrame.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    # Materialize the row ids in the step that generates them, so task retries cannot change them.
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            doc_id(),
            _find_candidates().alias("matches"),
        )
    )
    matches = _link_nearby_matches(_locate_matches(scanned), reach).filter(
        f"linked OR listed < {len(STRONG_PATTERNS)}"
    )
    fields = ("kind", "start", "end", "role", "scope", "linked")
    sorted_spans = sort_array(
        collect_list(struct("start", "listed", struct(*fields).alias("span")))
    )
    spans_by_row = matches.groupBy("row").agg(sorted_spans["span"].alias("spans"))
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _find_candidates() -> Column:
    """Match all patterns. Context and scope patterns run only if a strong or weak pattern matched."""
    primary_matches = concat(
        *map(_find_matches, (*STRONG_PATTERNS, *WEAK_SECRET_PATTERNS))
    )
    context_matches = map(_find_matches, (*CONTEXT_PATTERNS, _SCOPE_END))
    return bind(
        primary_matches,
        lambda matches: when(size(matches) > 0, concat(matches, *context_matches)),
    )


def _find_matches(part: CredentialPattern) -> Column:
    """Return a pattern's matches, each with its `length` and its `gap` from the previous match."""
    doc_text, pattern = text(), lit(part.pattern)

    def to_match_structs(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(_ALL_PATTERNS.index(part)).alias("listed"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                match.rlike(part.must_hold).alias("holds"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        match_structs = bind(
            split(doc_text, pattern), lambda gaps: to_match_structs(matches, gaps)
        )
        return when(size(matches) > 0, match_structs).otherwise(array())

    return bind(
        when(doc_text.contains(part.cue), regexp_extract_all(doc_text, pattern, 0)),
        with_gaps,
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope. Each window covers a single text."""
    pattern_window = Window.partitionBy("row", "listed").orderBy("number")
    doc_window = Window.partitionBy("row").orderBy("start")
    pattern_columns = {
        name: array(*(lit(getattr(pattern, name)) for pattern in _ALL_PATTERNS))[
            col("listed")
        ]
        for name in ("kind", "role")
    }
    complementary_roles = array(
        *(lit(list(pattern.needs)) for pattern in _ALL_PATTERNS)
    )[col("listed")]
    is_scope_end = col("kind") == _SCOPE_END.kind
    return (
        scanned.select("row", inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(pattern_window))
        .withColumns(
            {
                "start": col("end") - col("length"),
                "needs": complementary_roles,
                **pattern_columns,
            }
        )
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(col("holds") & ~is_scope_end)
        .select("row", "scope", "listed", "kind", "role", "needs", "start", "end")
    )


def _link_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Add `linked` using an interval join on bins of `reach` code points.

    Matches in a bin with the same `role` and `needs` are first merged into one bounding interval,
    so each match joins to only a few rows. The result is still exact, because a match's search
    range is too wide to fit between two matches in the same bin.
    """

    def explode_bins(margin: int) -> Column:
        bounds = f"(start - {margin}) div {reach}, (`end` + {margin}) div {reach}"
        return expr(f"explode(sequence({bounds}))")

    join_keys = ["row", "scope", "stretch"]
    bounding_intervals = (
        matches.withColumn("stretch", explode_bins(0))
        .groupBy(*join_keys, struct("role", "needs").alias("partner"))
        .agg(F.min("start").alias("partner_start"), F.max("end").alias("partner_end"))
    )
    is_linked = expr(
        f"""partner_start - `end` <= {reach} AND start - partner_end <= {reach}
        AND array_contains(needs, partner.role) AND array_contains(partner.needs, role)"""
    )
    return (
        matches.withColumn("stretch", explode_bins(reach))
        .join(bounding_intervals, join_keys, "left")
        .groupBy(*matches.columns)
        .agg((count_if(is_linked) > 0).alias("linked"))
    )
