"""Secrets in texts, told apart by how many repositories and owners share them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.storage import row_key, stored
from tickspark.session import ship_package
from tickspark.sources.tables import table_path

#: Kinds that are always reported, in the order that breaks ties: pattern, group that holds the secret, least characters, strings of which a text has one if it has a match.
BASE_KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, ("passw", "secret", "token", "api")),
    "access": (r"AKIA[A-Z0-9]+", 0, 16, ("akia",)),
    "hex": (r"[0-9a-f]+", 0, 32, ()),
}
#: Kinds that are reported only where their owner alone has the secret.
MORE_KINDS = {
    "github": (r"gh[oprsu]_[A-Za-z0-9]+", 0, 40, ("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]+", 0, 20, ("xox",)),
    "jwt": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30, ("eyj",)),
    "bearer": (r"Bearer\x20+([A-Za-z0-9+/_.=-]+)", 1, 20, ("bearer",)),
    "login": (r"://[^\s:/@]+:([^\s:/@]+)@", 1, 6, ("://",)),
}
_KINDS = {name: (re.compile(x[0], re.ASCII), *x[1:]) for name, x in (BASE_KINDS | MORE_KINDS).items()}
#: A run of 32 hexadecimal digits or more; shorter runs fail, so they need no match.
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")


def find_secrets(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, secret) of all kinds' leftmost matches that are long enough, in order."""
    lower = text.lower()
    found = []
    for place, (kind, (pattern, group, least, hints)) in enumerate(_KINDS.items()):
        if hints and not any(x in lower for x in hints):
            continue
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), place, match.end(), kind, match[group]))
    return [(start, end, kind, secret) for start, _, end, kind, secret in sorted(found)]


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, repository, owner, row_key, found) for each row; found has kind, start, end and the secret's hash."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.string())]))
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end, "secret": hashlib.sha256(secret.encode()).hexdigest()[:32]} for start, end, kind, secret in find_secrets(text or "")]
                for text in batch.column(4).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, spans)], names=["doc_id", "repository", "owner", "row_key", "found"])

    return docs.mapInArrow(
        scan, "doc_id long, repository string, owner string, row_key long, found array<struct<kind:string,start:int,end:int,secret:string>>"
    )


def scan_secrets(docs: DataFrame, repository: str, owner: str, times: float = 3.0) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text and the two columns named).

    Equal secrets are counted over the whole corpus. One that has at least ``times`` as many
    repositories, and as many owners, as the median secret is a widely copied example, any
    other is taken for live. Returns doc_id, row_key, n_assign, n_access, n_hex, base_sha256 (of the base
    kinds' "kind:start:end", comma-joined), spans (with the further kinds where live),
    n_live, n_example and ``live``: the places of live secrets. A null text is empty; a null
    repository or owner counts as none. Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"),
        row_key().alias("row_key"), F.col("text").cast("string").alias("text"),
    )
    found = stored(candidates(docs).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.where(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("at"))
    holders = each.select(F.col("at.secret").alias("secret"), "repository", "owner").distinct()
    shared = stored(holders.groupBy("secret").agg(F.countDistinct("repository").alias("n_repositories"), F.countDistinct("owner").alias("n_owners")), "secrets")
    usual = shared.agg(*[F.greatest(F.percentile_approx(x, 0.5), F.lit(1)).alias(x) for x in ("n_repositories", "n_owners")]).first()
    common = (F.col("n_repositories") >= times * usual["n_repositories"]) & (F.col("n_owners") >= times * usual["n_owners"])
    # Few secrets are examples, so only those are joined; a secret that very many rows hold needs no task of its own.
    examples = shared.where(common).select("secret", F.lit(True).alias("example"))
    judged = each.select("row", F.col("at.secret").alias("secret"), "at").join(examples, "secret", "left").withColumn("example", F.col("example").isNotNull())
    rows = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("at.start", "at.end", "at.kind", "example"))).alias("judged"),
    )
    kinds = ", ".join(f"'{x}'" for x in BASE_KINDS)
    label = "x -> concat(x.kind, ':', x.start, ':', x.end)"
    live = F.expr("filter(judged, x -> not x.example)")
    return found.join(rows, "row", "left").select(
        "doc_id", "row_key",
        *[F.expr(f"cast(size(filter(found, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.expr(f"sha2(array_join(transform(filter(found, x -> x.kind in ({kinds})), {label}), ','), 256)").alias("base_sha256"),
        F.expr(
            f"array_join(transform(filter(found, x -> x.kind in ({kinds}) or exists(judged, y -> y.kind = x.kind and y.start = x.start and not y.example)), {label}), ',')"
        ).alias("spans"),
        F.coalesce(F.size(live), F.lit(0)).cast("long").alias("n_live"),
        F.coalesce(F.expr("size(filter(judged, x -> x.example))"), F.lit(0)).cast("long").alias("n_example"),
        F.coalesce(F.transform(live, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))), F.expr("array()").cast("array<struct<start:int,end:int>>")).alias("live"),
    )


def redact_secrets(docs: DataFrame, repository: str, owner: str, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each live secret's place in the text replaced by ``mask``; n_chars follows.

    Widely copied examples stay. No row is dropped.
    """
    live = scan_secrets(docs, repository, owner).where("n_live > 0")
    live = live.select(F.col("row_key").alias("_row"), F.col("live").alias("_live")).dropDuplicates(["_row"])
    joined = docs.join(live, row_key() == F.col("_row"), "left")
    # Places may overlap, so each adds only what lies beyond the furthest end before it.
    clean = F.aggregate(
        "_live",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        lambda done, at: F.when(at["end"] <= done["end"], done).otherwise(
            F.struct(
                F.when(at["start"] < done["end"], done["text"]).otherwise(
                    F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, at["start"] - done["end"]), F.lit(mask))
                ).alias("text"),
                at["end"].alias("end"),
            )
        ),
        lambda done: F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, F.length("text"))),
    )
    text = F.when(F.col("_live").isNotNull(), clean).otherwise(F.col("text"))
    changed = joined.withColumn("text", text).drop("_row", "_live")
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of all ``documents``: a source is an owner, and its texts of one language a repository."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    docs = docs.select("doc_id", "text", F.concat_ws("/", "source", "lang").alias("repository"), F.col("source").alias("owner"))
    return scan_secrets(docs, "repository", "owner").drop("row_key", "live")
