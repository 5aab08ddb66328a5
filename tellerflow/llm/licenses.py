"""Finding licences by the digests of canonical texts, with built-in functions only.

The canonical form follows the SPDX matching guidelines: case, white space, punctuation, comment and list markers,
copyright lines and equivalent spellings make no difference. Any other change of wording does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.known_licenses import known_licenses
from tellerflow.llm.runtime import Step, select_id_and_text, row_key

# Spellings that mean the same in a licence, and the one that stands for both.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|[©\d<\[{:])|©|\(c\)\h*+\d).*+(?:\R[^\p{L}\p{N}\n]*+all rights reserved)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-h])[.)](?=\h)"
_BLANK_LINE = r"\n\h*+\r?\n"


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Each ``doc_id`` with its ``licenses`` in name order, ``is_license`` and ``digest``.

    ``catalog`` has a ``license`` and a ``text`` for each known wording; the default is ``known_licenses``.
    ``digest`` is the SHA-256 of the entire canonical text, and ``is_license`` says that it is a known one. Each
    entire paragraph and line is looked up too, which finds the headers and notices within longer texts.

    A null or blank text has no licence, and the digest of the empty string. A wording that several licences share
    gives all of them. Rows with the same id and text give one result; a null id is an id like any other. Catalog
    rows without a name or without words are ignored, as are other columns. No rows give no rows.
    """
    catalog = known_licenses(docs.sparkSession) if catalog is None else catalog
    wordings = catalog.select(
        "license", _join_paragraphs(_split_paragraphs("text")).alias("canonical")
    ).dropna()
    digests = wordings.filter(F.col("canonical") != "").select(
        "license", F.sha2("canonical", 256).alias("digest")
    )
    known = Step(digests.distinct(), "licenses", 64 + F.octet_length("license"))

    split = select_id_and_text(docs).select(
        row_key().alias("row"), _split_paragraphs("text").alias("paragraphs")
    )
    paragraphs = F.col("paragraphs")
    joined = F.transform(paragraphs, lambda lines: F.array_join(lines, ""))
    parts = F.concat(
        F.when(F.size(paragraphs) > 1, joined).otherwise(F.array()),
        F.flatten(paragraphs),
    )
    units = split.select(
        "row",
        F.posexplode(F.concat(F.array(_join_paragraphs(paragraphs)), parts)).alias(
            "place", "unit"
        ),
    )
    entire = F.col("place") == 0
    hashed = units.filter(entire | (F.col("unit") != "")).select(
        "row", "place", F.sha2("unit", 256).alias("digest")
    )
    found = hashed.join(known.lookup, "digest", "left").filter(
        entire | F.col("license").isNotNull()
    )
    summary = found.groupBy("row").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.bool_or(entire & F.col("license").isNotNull()).alias("is_license"),
        F.max(F.when(entire, F.col("digest"))).alias("digest"),
    )
    return summary.select("row.doc_id", "licenses", "is_license", "digest")


def _split_paragraphs(text: str) -> Column:
    """For each paragraph, its canonical lines. Only a truly blank line ends one, so a comment block is one."""
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), _BLANK_LINE), _normalize_lines
    )


def _normalize_lines(paragraph: Column) -> Column:
    text = F.regexp_replace(
        F.lower(paragraph), f"{_LINE_START}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    for variant, spelling in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", ""), "\n")


def _join_paragraphs(paragraphs: Column) -> Column:
    return F.array_join(F.flatten(paragraphs), "")
