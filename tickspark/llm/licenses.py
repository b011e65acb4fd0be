"""Licence texts and notices, found by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.sources.tables import table_path

#: One-line notices by the licence that they name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
#: Ends the terms of longer licences.
LAST_LINE = "END OF TERMS AND CONDITIONS"
#: Other spellings of words in licences, after the first of which the digest is taken.
SPELLINGS = (
    ("license", "licence"), ("noninfringement", "non-infringement"), ("acknowledgment", "acknowledgement"), ("favor", "favour"), ("organization", "organisation"),
    ("authorized", "authorised"), ("merchantability", "merchantibility"), ("sublicense", "sub-license"), ("sublicense", "sublicence"), ("copyright holder", "copyright owner"), ("https", "http"),
)
#: A line that only names the licence, such as "The MIT License (MIT)".
_TITLE = r"(?:the )?(?:mit|isc|zlib|expat|0?bsd|new|modified|revised|simplified|original|zero|two|three|[023]|apache|mozilla|gnu)\b[ /-]?(?:[\w./-]+ ){0,4}licen[cs]e[ ,]*(?:\([^)\n]*\)|v(?:ersion)? ?\d[^\n]{0,30})?"
#: Titles, copyright lines and the like above a licence's first sentence.
HEAD = rf"\A(?:[^\p{{L}}\p{{N}}©(]*+(?:\(?{_TITLE}|version \d[^\n]{{0,30}}|(?:copyright\b|\(c\)|©)[^\n]*+|all rights reserved)[^\p{{L}}\p{{N}}\n]*+(?:\n|\z))++"
#: Every known text has one of these, whichever spelling it uses; texts without any need no digest.
MARKS = r"(?i)licen[cs]|permission|warrant"


def canonical(text: Column) -> Column:
    """A text without case, titles, copyright lines, punctuation and spacing, in one spelling."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), r"\r", ""), HEAD, " ")
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n]*(?:(copyright|\(c\)|©)\s*(\(c\)|©|\d|<|\[|by\b)[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$", " ")
    for one, other in SPELLINGS:
        text = F.regexp_replace(text, rf"\b{other}(?=(?:s|d|es?)?\b)", one)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the licences and notices that come with the library.

    A file's name is the licence, with ``+`` and a word for a second wording of the same one.
    Instructions after a licence's last term are often left out, so it is also known without.
    """
    texts = [(path.stem.split("+")[0], path.read_text()) for path in sorted((Path(__file__).parent / "known_licenses").glob("*.txt"))]
    texts += [(name, text[: text.index(LAST_LINE) + len(LAST_LINE)]) for name, text in texts if LAST_LINE in text]
    # Literals tell the optimizer how small the table is, so it goes to the documents and none of them is shuffled for the join.
    rows = [F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in [*texts, *NOTICES.items()]]
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, whole_license, licenses) for every row of ``docs`` (doc_id, text).

    ``whole_license`` is the licence whose text the document's whole text is, ``licenses`` those
    of its lines that are known texts, sorted. ``known`` has (license, text); each text must
    have one of ``MARKS``. Case, punctuation, spacing, titles, copyright lines and equivalent
    spellings make no difference. A null or empty text has no licence; repeated rows stay.
    """
    digests = known.select(digest(F.col("text")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    marked = docs.select("doc_id", F.when(F.col("text").rlike(MARKS), F.col("text")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(MARKS))
    parts = F.concat(F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("part"))), F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part"))))
    # Rows without a mark go on with one empty part, so that all rows pass the one join.
    each = marked.select("doc_id", "row", F.explode_outer(parts).alias("at")).select("doc_id", "row", "at.whole", digest(F.col("at.part")).alias("digest"))
    found = each.join(digests, "digest", "left")
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("license"))).alias("whole_license"), F.array_sort(F.collect_set("license")).alias("licenses")
    ).drop("row")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences of all ``documents``."""
    return scan_licenses(spark.read.parquet(table_path(tables, "documents")), known_licenses(spark))
