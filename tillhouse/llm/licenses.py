"""Detect licences by the digest of their canonical form, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, whitespace, punctuation, comment markers,
list markers, copyright lines, copyright holder names and spelling variants are ignored. The full canonical
text is hashed and joined to the digests of known licences, as is each complete paragraph and line in order
to detect notices. A licence that is only mentioned within a sentence, or whose terms were modified, has a
different digest and doesn't match. Text is never shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    transform,
    when,
)

from tillhouse.llm.expressions import bind, split_lines, text_or_empty
from tillhouse.llm.license_digests import known_digests
from tillhouse.llm.license_texts import known_texts
from tillhouse.llm.rows import ROW_KEY_COLUMNS, join_on_row_key, row_key
from tillhouse.runtime import materialize

# Broadcast up to this many digests (about 100 bytes each). Larger lookup tables use a shuffle join.
MAX_BROADCAST_DIGESTS = 100_000

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
# Avoid matching wrapped licence terms that begin with "copyright", as in "copyright notice and this ...".
_COPYRIGHT_LINE = r"(?:copyright\b(?!\s+(?:notice|holder|owner|law|interest|and|licen[cs]e)s?\b)|©|c\) *\d{4}).*"
_LIST_MARKER = r"(?:\d{1,2}[.)]|[a-z]\)|[ivx]{1,4}\))[ \t]"
_NOTICE_OPENING = (
    r"^(?:this(?:work|project|software|code|file|document|content)is)?"
    r"(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=cc|creative))?"
)
# The text immediately before and after each copyright holder name in the short permissive licences.
HOLDER_PLACES = {
    "neitherthenameof": "northenamesof",
    "northenamesof": "contributorsmaybeused",
    "thissoftwareisprovidedby": "asisandany",
    "innoeventshall": "beliable",
}
LONGEST_HOLDER = 80
# Spelling variants and their canonical forms, applied after spaces and punctuation are removed.
SAME_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return common licences by ``license_id``, with ``text`` for short ones and ``digest`` for long ones."""
    records = [
        {"license_id": license_id, "text": text} for license_id, text in known_texts()
    ]
    records += [
        {"license_id": license_id, "digest": digest}
        for license_id, digest in known_digests()
    ]
    parsed = from_json(
        lit(json.dumps(records)),
        "array<struct<license_id: string, text: string, digest: string>>",
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from files named ``<id>.txt``, the layout of the SPDX licence list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving line breaks."""
    canonical = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    canonical = regexp_replace(canonical, r"[^\p{L}\p{N}\n&]+", "")
    for variant, replacement in SAME_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return canonical


def _compute_digest(lines: Column) -> Column:
    """Hash canonical lines, ignoring line wrapping, holder names and variations in a notice's opening phrase."""
    joined = bind(replace(lines, lit("\n"), lit("")), _strip_copyright_holders)
    return sha2(regexp_replace(joined, _NOTICE_OPENING, "licensedunder"), 256)


def _strip_copyright_holders(joined: Column) -> Column:
    stripped = joined
    for prefix, suffix in HOLDER_PLACES.items():
        stripped = regexp_replace(
            stripped, f"{prefix}.{{0,{LONGEST_HOLDER}}}?{suffix}", prefix + suffix
        )
    # All these licences contain a liability disclaimer, so skip the regexes for texts without one.
    return when(joined.contains("beliable"), stripped).otherwise(joined)


def _build_digest_lookup(known: DataFrame) -> DataFrame:
    """Return distinct (``license_id``, ``digest``) pairs, excluding entries whose canonical text is empty."""
    digest_exprs = {
        "digest": col("digest"),
        "text": _compute_digest(canonicalize_lines(col("text"))),
    }
    digest = coalesce(
        *(expr for name, expr in digest_exprs.items() if name in known.columns)
    )
    digest_lookup = materialize(
        known.select("license_id", digest.alias("digest")).distinct()
    )
    digest_lookup = digest_lookup.filter(col("digest") != sha2(lit(""), 256))
    return (
        broadcast(digest_lookup)
        if digest_lookup.count() <= MAX_BROADCAST_DIGESTS
        else digest_lookup
    )


def scan_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Add ``licenses``, ``is_license_text`` and ``canonical_digest`` to every row.

    ``known`` holds a ``license_id`` with either its ``text`` or a ``digest`` from an earlier scan, and defaults to
    ``builtin_licenses``. If the full text matches, ``is_license_text`` is true and ``licenses`` identifies it;
    otherwise ``licenses`` is the sorted list of licences matching a complete paragraph or line. Licence IDs that
    share the same text are all listed.

    Null and empty texts get the digest of the empty string and no licence. Duplicate rows get the same result, and
    there are no constraints on document IDs or text length. Existing columns with the output names are replaced.
    """
    digest_lookup = _build_digest_lookup(
        builtin_licenses(documents.sparkSession) if known is None else known
    )

    def compute_part_digests(lines: Column) -> Column:
        parts = array_distinct(
            concat(array(lines), split(lines, "\n\n"), split_lines(lines))
        )
        return transform(parts, _compute_digest)

    is_full_text = col("part") == 0
    matches = (
        documents.select(*row_key(), "text")
        .select(
            *ROW_KEY_COLUMNS,
            posexplode(
                bind(canonicalize_lines(text_or_empty()), compute_part_digests)
            ).alias("part", "digest"),
        )
        .join(digest_lookup, "digest", "left")
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            collect_set(when(is_full_text, col("license_id"))).alias("as_whole"),
            collect_set("license_id").alias("in_parts"),
            F.max(when(is_full_text, col("digest"))).alias("canonical_digest"),
        )
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "sort_array(if(size(as_whole) > 0, as_whole, in_parts)) AS licenses",
            "size(as_whole) > 0 AS is_license_text",
            "canonical_digest",
        )
    )
    return join_on_row_key(documents, matches)
