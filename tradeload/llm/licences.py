"""Licence scan: canonical digests of texts, hash-joined to known licences."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, as (pattern, canonical form).
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("organisation", "organization"),
    ("authorised", "authorized"),
    ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"),
    ("https", "http"),
)

# Licence texts, with the titles and appendices that copies have or leave out, and the notices that stand for a licence.
KNOWN_LICENCES = Path(__file__).with_name("licence_texts.json")

# Lines that name who holds the copyright, in lower case; wrapped sentences can start with the same word.
_NO_HOLDER = (
    "holders?|owners?|ownership|notices?|statements?|disclaimers?|laws?|treaty|treaties|doctrines?|interests?|licen[cs]es?|"
    "permissions?|protection|infringement|resulting|and|or|on|of|in|is|are|if|to|the (?:software|library|program|work)"
)
COPYRIGHT_LINE = (
    r"(?m)^[^\w\n]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}|copyright[ \t]*(?:\(c\)|[©<\[{])|©"
    rf"|copyright[ \t]+(?!(?:{_NO_HOLDER})\b)[\p{{L}}\p{{N}}]|all rights reserved[^\w\n]*$)[^\n]*$"
)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the common licences, a row for each form in which a text is copied."""
    rows = [
        (entry["licence"], "\n\n".join(part for part in (title, entry["text"], appendix) if part))
        for entry in json.loads(KNOWN_LICENCES.read_text(encoding="utf-8"))
        for title in ("", *entry.get("titles", ()))
        for appendix in sorted({"", entry.get("appendix", "")})
    ]
    return spark.createDataFrame(rows, "licence string, text string")


def canonical(text: Column) -> Column:
    """Lower case, copyright lines dropped, punctuation as spaces, one spelling per word."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for spelling, form in sorted(EQUIVALENT_SPELLINGS, key=lambda pair: -len(pair[0])):
        text = F.regexp_replace(text, rf"\b{spelling}\b", form)
    return text


def digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def scan_licences(documents: DataFrame, licences: DataFrame) -> DataFrame:
    """The licences whose entire text a document is, or carries as an entire line.

    Returns one row per input row: ``doc_id, licence, whole_text, licences``:
    the licence that the whole text equals (else null), whether there is one,
    and the sorted licences found on lines of their own.  Texts are compared
    by the digest of their canonical form.  Null and empty texts, and licences
    without a word, match nothing.  Licences with equal canonical texts are all
    listed; ``licence`` is then the first.  Other columns are ignored.
    """
    known = (
        licences.select("licence", canonical(F.col("text")).alias("_text"))
        .where("_text <> '' and licence is not null")
        .groupBy(F.sha2(F.col("_text").cast("binary"), 256).alias("digest"))
        .agg(F.sort_array(F.collect_set("licence")).alias("names"))
    )
    parts = documents.select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc"), "text"
    ).select(
        "doc",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("text")).alias("digest"))),
                F.transform(
                    F.array_distinct(F.split(F.coalesce("text", F.lit("")), "\n")),
                    lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")),
                ),
            )
        ).alias("part"),
    ).select("doc", "part.*")
    found = parts.join(known, "digest", "left")
    return found.groupBy("doc").agg(
        F.min(F.when(F.col("whole"), F.col("names")[0])).alias("licence"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("names")))).alias("licences"),
    ).select("doc.doc_id", "licence", F.col("licence").isNotNull().alias("whole_text"), "licences")
