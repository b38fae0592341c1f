"""Finding credentials by their patterns and by their randomness, with built-in functions only."""

from dataclasses import dataclass
from itertools import groupby
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_key,
    bind_once,
    row_text,
    materialize_stage,
    join_findings,
    merge_result_columns,
)
from tillrank.llm.randomness import ENCODINGS, infer_encoding, score_randomness

# The known shapes of secrets, in the order that settles equal starts.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
SECRET_KINDS = [*SECRET_PATTERNS, "random"]

# Evidence is counted in steps of this size up to a ceiling, which bounds its histogram.
_EVIDENCE_STEP_SIZE = 0.05
_MAX_EVIDENCE_STEPS = 160


@dataclass(frozen=True)
class RandomnessRules:
    """When a run of letters, digits and ``+/_-`` counts as a secret of the kind ``random``.

    Attributes:
        min_chars: Shorter runs aren't tested.
        test_level: The level at which each test of the battery may reject randomness.
        false_discovery_rate: The share of ordinary tokens allowed among those reported.
    """

    min_chars: int = 16
    test_level: float = 0.002
    false_discovery_rate: float = 0.01


def scan_secrets(
    docs: DataFrame,
    rules: RandomnessRules = RandomnessRules(),
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Find the matches of :data:`PATTERNS`, and the tokens that look randomly generated.

    Matches are leftmost and don't overlap within a kind; an assignment counts if its value has six
    characters, and its span starts at the keyword. A token is ``random`` if no test of the battery
    rejects it and it is significantly less regular than text. Significance is decided over the
    whole corpus by the Benjamini-Hochberg rule, apart for each encoding and doubling of length, so
    that the many short words don't drown long keys, nor long keys excuse short words. A token that
    lies inside a match isn't reported again. Null and empty texts have no secrets.

    Args:
        keep_text: False leaves ``text`` out of the result, which spares shuffling it.

    Adds:
        secrets: ``kind``, ``start`` and ``end`` (code points, exclusive), by start and then kind.
    """
    documents = with_document_key(docs)
    found = materialize_stage(
        _score_candidates(_find_candidates(documents, rules), rules),
        "secret-candidates",
    )
    needed = _compute_fdr_thresholds(found, rules.false_discovery_rate)
    is_token = F.col("kind") == SECRET_KINDS.index("random")
    discovered = F.col("steps") >= F.try_element_at(needed, "stratum")

    so_far = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "kind")
    matched_until = F.max(F.when(~is_token, F.col("end")).otherwise(0)).over(so_far)
    spans = (
        found.filter(~is_token | discovered)
        .withColumn("matched_until", matched_until)
        .filter(~is_token | (F.col("end") > F.col("matched_until")))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias(
                "spans"
            )
        )
    )

    def named(span: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span["kind"]].alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    secrets = F.coalesce(F.transform("spans", named), F.array()).alias("secrets")
    return merge_result_columns(
        join_findings(documents, spans, keep_text), F.struct(secrets)
    )


def _find_candidates(documents: DataFrame, rules: RandomnessRules) -> DataFrame:
    """A row for each match of a pattern and each candidate token, with its offsets."""
    text = row_text()

    def located(kind: int, pattern: str) -> Column:
        def entries(matches: Column) -> Column:
            # Splitting at the pattern leaves the text before each match.
            gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
            return F.transform(
                F.when(F.size(matches) > 0, gaps).otherwise(matches),
                lambda gap, number: F.struct(
                    F.lit(kind).alias("kind"),
                    number.alias("number"),
                    F.length(gap).alias("gap"),
                    matches[number].alias("token"),
                ),
            )

        return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), entries)

    patterns = [
        *SECRET_PATTERNS.values(),
        f"[{ENCODINGS['base64'][0]}]{{{max(2, rules.min_chars)},}}",
    ]
    earlier = Window.partitionBy(*DOC_KEY_COLUMNS, "kind").orderBy("number")
    value = F.regexp_extract("token", SECRET_PATTERNS["assign"], 2)
    too_short = (F.col("kind") == SECRET_KINDS.index("assign")) & (
        F.length(value) < MIN_ASSIGNED_CHARS
    )
    return (
        documents.select(
            *DOC_KEY_COLUMNS,
            F.inline(F.concat(*map(located, range(len(SECRET_KINDS)), patterns))),
        )
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.length("token")).over(earlier))
        .withColumn("start", F.col("end") - F.length("token"))
        .filter(~too_short)
    )


def _score_candidates(matches: DataFrame, rules: RandomnessRules) -> DataFrame:
    """Give tokens their ``stratum`` and ``steps`` of evidence; none if the battery rejects them."""
    one_sided, two_sided = (
        NormalDist().inv_cdf(1 - rules.test_level / n) for n in (1, 2)
    )

    def steps(scores: Column) -> Column:
        uneven = (
            F.greatest(scores["symbols"], scores["classes"], -scores["runs"])
            > one_sided
        )
        rejected = uneven | (F.abs(scores["serial"]) > two_sided)
        counted = F.greatest(
            F.floor(scores["evidence"] / _EVIDENCE_STEP_SIZE), F.lit(0)
        )
        return F.when(rejected, 0).otherwise(
            F.least(counted, F.lit(_MAX_EVIDENCE_STEPS))
        )

    token = F.col("token")
    is_token = F.col("kind") == SECRET_KINDS.index("random")
    stratum = F.concat(
        "encoding", F.lit(":"), F.floor(F.log2(F.length(token))).cast("string")
    )
    return matches.withColumn(
        "encoding", F.when(is_token, infer_encoding(token))
    ).select(
        *DOC_KEY_COLUMNS,
        "kind",
        "start",
        "end",
        stratum.alias("stratum"),
        F.when(
            is_token, bind_once(score_randomness(token, F.col("encoding")), steps)
        ).alias("steps"),
    )


def _compute_fdr_thresholds(tokens: DataFrame, rate: float) -> Column:
    """A map from each stratum to the least evidence that the Benjamini-Hochberg rule accepts."""
    histogram = (
        tokens.filter(F.isnotnull("stratum"))
        .groupBy("stratum", "steps")
        .count()
        .collect()
    )
    needed = {}
    for stratum, own in groupby(
        sorted(histogram, reverse=True), key=lambda row: row.stratum
    ):
        own = list(own)
        total = sum(row["count"] for row in own)
        stronger = 0
        for _, steps, count in own:
            stronger += count
            if (
                NormalDist().cdf(-steps * _EVIDENCE_STEP_SIZE)
                <= rate * stronger / total
            ):
                needed[stratum] = steps
    entries = (F.lit(part) for entry in needed.items() for part in entry)
    return F.create_map(*entries).cast("map<string, int>")
