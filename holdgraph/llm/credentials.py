"""Detect credentials and distinguish live secrets from examples by how widely they are shared.

Regex patterns find candidates. A value shared by many owners comes from documentation or a
template, however random it looks, while a random value with a single owner is likely in use. Raw
values never leave the task that finds them: only their SHA-256 digests are counted.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdgraph.llm.columns import document_key, wrap_with_document_key, unwrap_with_text
from holdgraph.llm.texts import map_text_chunks
from holdgraph.plans.lookups import join_sparse, join_stage
from holdgraph.plans.stages import Stage, materialize, stage

LIVE, EXAMPLE, WEAK = "live", "example", "weak"


@dataclass(frozen=True)
class Detector:
    """A regex valid in Python and RE2. The value is its last group, or the full match if none."""

    kind: str
    pattern: str
    min_length: int


# Patterns that are worth reporting regardless of ownership.
STRICT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", "AKIA[A-Z0-9]+", 20),
    Detector("hex", "[0-9a-f]{24,}", 24),
)
# Patterns so common that only ownership makes a match suspicious.
LOOSE_DETECTORS = (
    Detector("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 8),
    Detector("bearer", r"(?i:bearer) +([A-Za-z0-9+/_.=-]+)", 16),
    Detector("opaque", "[A-Za-z0-9+_-]{24,}", 24),
)

_PLACEHOLDER = re.compile(
    "example|sample|dummy|changeme|your|xxxx|123456", re.IGNORECASE
)
_MIN_BITS_PER_CHARACTER = 2.75
_SPAN_SCHEMA = "start int, end int, kind string, value_start int, value_end int"
_SCAN_BYTES = 8 * 2**20


def looks_random(value: str) -> bool:
    """Return whether a value has high entropy, a digit followed by a letter and no placeholder."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    return (
        -sum(freq * math.log2(freq) for freq in frequencies) >= _MIN_BITS_PER_CHARACTER
        and re.search("[0-9][A-Za-z]", value) is not None
        and not _PLACEHOLDER.search(value)
    )


def _find_candidates(
    texts: pa.Array, detectors: tuple[Detector, ...]
) -> list[list[tuple]]:
    candidates = [[] for _ in range(len(texts))]
    for detector in detectors:
        pattern = re.compile(detector.pattern, re.ASCII)
        # Prefilter with RE2, which skips non-matching texts much faster but returns no offsets.
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.pattern)
        )
        for row in matching_rows.to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(value := match[pattern.groups]) >= detector.min_length:
                    span = *match.span(), detector.kind, *match.span(pattern.groups)
                    candidates[row].append((span, value, looks_random(value)))
    return candidates


@dataclass(frozen=True)
class CredentialScanner:
    """Scans documents for credentials. ``owner`` and ``repository`` are input column names.

    A value is classified as an example if it has more than ``max_owners`` owners, or multiple
    owners and more than ``max_repositories`` repositories. Otherwise it is live if it looks
    random, and weak if not.

    Null texts have no findings. Null owners and repositories are not counted, and duplicate rows
    do not affect the counts. Every row gets a result, even if its ``doc_id`` is null.
    """

    owner: str = "owner"
    repository: str = "repository"
    max_owners: int = 2
    max_repositories: int = 10
    detectors: tuple[Detector, ...] = STRICT_DETECTORS + LOOSE_DETECTORS

    def report(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, findings) with each detector's leftmost non-overlapping matches.

        A finding is (start, end, kind, value_start, value_end, n_owners, n_repositories, verdict).
        Findings are in text order. Offsets are in code points, and end offsets are exclusive.
        """
        scanned = self._scan(docs)
        rows = join_stage(
            scanned.select("document"), self._findings(scanned), "document", "left"
        )
        return rows.select(
            "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace live values with ``mask``, merging overlaps and keeping all rows and columns."""

        def mask_span(acc: Column, span: Column) -> Column:
            start = span["value_start"]
            cursor = acc["reached"]
            prefix = F.substr("row.text", cursor + 1, start - cursor)
            text = F.when(start >= cursor, F.concat(acc["text"], prefix, F.lit(mask)))
            return make_state(
                text.otherwise(acc["text"]), F.greatest(cursor, span["value_end"])
            )

        def make_state(text: Column, cursor: Column) -> Column:
            return F.struct(text.alias("text"), cursor.alias("reached"))

        def append_tail(acc: Column) -> Column:
            return F.concat(acc["text"], F.substr("row.text", acc["reached"] + 1))

        def get_value_span(finding: Column) -> Column:
            return F.struct(
                *(finding[name].alias(name) for name in ("value_start", "value_end"))
            )

        live_findings = F.filter("findings", lambda finding: finding["verdict"] == LIVE)
        spans = F.sort_array(F.transform(live_findings, get_value_span))
        rows = join_sparse(
            wrap_with_document_key(docs), self._findings(self._scan(docs)), "document"
        )
        return unwrap_with_text(
            rows,
            F.aggregate(spans, make_state(F.lit(""), F.lit(0)), mask_span, append_tail),
        )

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Return (document, owner, repository, candidates) per row, in one pass over the texts."""
        detectors = self.detectors
        scan_result = map_text_chunks(
            lambda texts: {"candidates": _find_candidates(texts, detectors)},
            f"candidates array<struct<span struct<{_SPAN_SCHEMA}>, value string, looks_random boolean>>",
            _SCAN_BYTES,
        )
        rows = docs.select(
            document_key(),
            F.col(self.owner).cast("string").alias("owner"),
            F.col(self.repository).cast("string").alias("repository"),
            scan_result["candidates"].alias("candidates"),
        )

        def hash_value(candidate: Column) -> Column:
            digest = F.unhex(F.sha2(candidate["value"], 256))
            return candidate.withField("digest", digest).dropFields("value")

        return materialize(
            rows.withColumn("candidates", F.transform("candidates", hash_value))
        )

    def _findings(self, scanned: DataFrame) -> Stage:
        """Return (document, findings) for documents with at least one finding."""
        candidates = scanned.select(
            "document", "owner", "repository", F.inline("candidates")
        )
        digest_counts = stage(
            candidates.groupBy("digest").agg(
                F.count_distinct("owner").alias("n_owners"),
                F.count_distinct("repository").alias("n_repositories"),
            )
        )
        n_owners = F.col("n_owners")
        n_repositories = F.col("n_repositories")
        is_example = (n_owners > self.max_owners) | (
            (n_owners > 1) & (n_repositories > self.max_repositories)
        )
        verdict = (
            F.when(is_example, EXAMPLE)
            .when(F.col("looks_random"), LIVE)
            .otherwise(WEAK)
        )
        finding = F.struct("span.*", n_owners, n_repositories, verdict.alias("verdict"))
        return stage(
            join_stage(candidates, digest_counts, "digest")
            .groupBy("document")
            .agg(F.sort_array(F.collect_set(finding)).alias("findings"))
        )
