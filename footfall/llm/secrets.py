"""Detect credentials and classify them as examples or live secrets by their distinct owner count.

A key copied from a tutorial appears under many owners, while a leaked key appears under only one,
however often that owner repeats it. All logic uses native Spark expressions, and candidate secrets
are hashed before they leave the task that found them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import Steps, select_texts
from footfall.llm.expressions import let, running_totals
from footfall.operators.joins import join_salted


class Detector(NamedTuple):
    """A regex detection rule whose capture ``group`` holds the credential.

    Matches are leftmost and non-overlapping. Credentials shorter than ``min_length`` characters
    are dropped. Matches from a ``loose`` detector are reported only if not classified as examples.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    loose: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
LOOSE_DETECTORS = (
    Detector(
        "prefixed", r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}", loose=True
    ),
    Detector("bearer", r"Bearer\x20+([\w+/.=-]{20,})", group=1, loose=True),
    Detector("login", r"://[^\s/:@]++:([^\s/@]{6,}+)@", group=1, loose=True),
    Detector(
        "random",
        r"(?<!\p{Alnum})(?=\p{Alnum}{24})(?=\p{Alpha}*+\d)(?=[A-Z\d]*+[a-z])(?=[a-z\d]*+[A-Z])"
        r"\p{Alnum}+",
        loose=True,
    ),
)
DETECTORS = BASE_DETECTORS + LOOSE_DETECTORS


def find_secrets(
    documents: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return one row per finding, with ``doc_id``, ``kind``, ``start`` and ``end``.

    Offsets are zero-based and in code points. ``repositories`` and ``owners`` are corpus-wide
    distinct counts for the finding's ``secret_hash``. The ``verdict`` is ``live`` for a single
    owner. With multiple owners, it is ``example`` if there are at least ``example_owners`` owners
    or ``example_repositories`` repositories, and ``shared`` otherwise.

    ``repository`` and ``owner`` are column names; null counts as a distinct value. A null or empty
    text has no findings. Findings from duplicate rows are deduplicated and do not affect the
    counts. Texts are not truncated. Rows without a ``doc_id`` and extra columns are ignored, and
    empty input returns no rows.
    """
    texts = select_texts(documents, repository=F.col(repository), owner=F.col(owner))
    owner_count = F.col("owners")
    repo_count = F.col("repositories")
    verdict = (
        F.when(owner_count == 1, "live")
        .when(
            (owner_count >= example_owners) | (repo_count >= example_repositories),
            "example",
        )
        .otherwise("shared")
    )
    with Steps(documents.sparkSession) as steps:
        candidates = steps.store(_find_candidates(texts, detectors).distinct())
        stats = steps.store(
            _count_repositories_and_owners(candidates).withColumn("verdict", verdict)
        )
        return steps.keep(
            join_salted(candidates, stats, ["secret_hash"], "doc_id", size="mentions")
            .filter(~F.col("loose") | (F.col("verdict") != "example"))
            .select("doc_id", "kind", "start", "end", *stats.drop("mentions").columns)
        )


def _find_candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    matches = F.concat(
        *(_find_matches(F.col("text"), detector) for detector in detectors)
    )
    return texts.select("doc_id", "repository", "owner", F.inline(matches))


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return an array of the detector's findings in ``text``.

    Spark does not return match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps before them.
    """
    pattern = F.lit(detector.pattern)

    def build_finding(match: Column, end: Column, credential: Column) -> Column:
        finding = F.struct(
            F.lit(detector.kind).alias("kind"),
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            F.sha2(credential, 256).alias("secret_hash"),
            F.lit(detector.loose).alias("loose"),
        )
        return F.when(F.length(credential) >= detector.min_length, finding)

    def locate_matches(matches: Column) -> Column:
        matched_text = F.when(F.size(matches) > 0, text).otherwise("")
        gaps = F.slice(F.split(matched_text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        credentials = F.regexp_extract_all(matched_text, pattern, detector.group)
        spans = F.zip_with(
            matches, ends, lambda a, b: F.struct(a.alias("match"), b.alias("end"))
        )
        return F.zip_with(
            spans, credentials, lambda a, b: build_finding(a["match"], a["end"], b)
        )

    return F.array_compact(let(F.regexp_extract_all(text, pattern, 0), locate_matches))


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count mentions, repositories and owners per secret, aggregating in stages to limit skew."""
    mentions = F.sum("mentions").alias("mentions")
    return (
        candidates.groupBy("secret_hash", "owner", "repository")
        .agg(F.count("*").alias("mentions"))
        .groupBy("secret_hash", "owner")
        .agg(mentions, F.count("*").alias("repositories"))
        .groupBy("secret_hash")
        .agg(
            mentions,
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
        )
    )
