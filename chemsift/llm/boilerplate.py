"""Removal of lines that many sites repeat.

The spread of a line is its number of distinct sites.  A HyperLogLog sketch per
line, merged while rows are aggregated, estimates it in bounded space however
often the line occurs; lines whose estimate is near the threshold are counted
exactly.  One occurrence of each widespread line stays, so no text is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.llm.texts import read_table
from chemsift.runtime import materialize

MIN_SITES = 5
# Lines of fewer words also recur by chance, so they must be on so many times as many sites.
MIN_WORDS = 5
SHORT_FACTOR = 4
# Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
WORD = rf"(?:[{UNSPACED}]{{1,2}}+[\p{{P}}\p{{M}}]*+|[^\s{UNSPACED}]++)"
# log2 of the buckets of a sketch, and how many standard errors from the threshold count as near.
SKETCH_BITS = 10
NEAR_ERRORS = 6


def document_lines(docs: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id",
                   text: str = "text", site: str = "source") -> DataFrame:
    """(hash, doc_id, version, site, at, short): the trimmed lines that are not blank, with their positions.

    ``version`` is a hash of the text and tells texts with one id apart.  Lines of
    fewer than ``min_words`` words are short.  Rows without an id or text have no
    lines; documents without a site share one.
    """
    # Sketches ignore empty strings; with "=" before every name, "-" is no site's.
    name = F.col(site).cast("string")
    named = F.when(name != "", F.concat(F.lit("="), name)).otherwise("-")
    rows = docs.select(F.col(doc_id).alias("doc_id"), named.alias("site"), F.col(text).alias("text"))
    rows = rows.where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = rows.select("doc_id", F.xxhash64("text").alias("version"), "site",
                        F.posexplode(F.split("text", "\n")).alias("at", "line"))
    short = ~F.col("line").rlike(rf"^\s*+(?:{WORD}\s*+){{{min_words}}}")
    return lines.where(F.col("line").rlike(r"\S")).select(
        F.xxhash64(F.btrim("line", F.lit(" \t\r"))).alias("hash"), "doc_id", "version", "site", "at", short.alias("short"))


def widespread(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """(hash, sites, first_id, first_version, first_at): lines on at least min_sites sites and where they first occur.

    Short lines must be on SHORT_FACTOR times as many.  ``sites`` is exact near the
    threshold and an estimate above it.  The first occurrence has the smallest
    doc_id, then the smallest position.
    """
    error = NEAR_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    spread = lines.groupBy("hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "version", "at")).alias("first"),
        F.when(F.max("short"), min_sites * SHORT_FACTOR).otherwise(min_sites).alias("least"),
    ).where(F.col("sites") >= F.col("least") * (1 - error))
    spread = materialize(spread.select("hash", "sites", "least", F.col("first.doc_id").alias("first_id"),
                                       F.col("first.version").alias("first_version"), F.col("first.at").alias("first_at")))
    near = spread.where(F.col("sites") <= F.col("least") * (1 + error)).select("hash")
    # Distinct before the join: a line that occurs everywhere then has one row for each site.
    exact = (lines.select("hash", "site").distinct().join(near, "hash", "left_semi")
             .groupBy("hash").agg(F.count("*").alias("exact")))
    return (spread.join(exact, "hash", "left").withColumn("sites", F.coalesce("exact", "sites"))
            .where(F.col("sites") >= F.col("least")).drop("exact", "least"))


def _cleaned(docs: DataFrame, min_sites: int, min_words: int, doc_id: str, text: str, site: str) -> DataFrame:
    """row, rest and removed: each document, what stays of its text and how many lines go."""
    lines = materialize(document_lines(docs, min_words, doc_id, text, site))
    # Written first, so that the join below can split a line that occurs everywhere.
    spread = materialize(widespread(lines, min_sites))
    repeated = (
        lines.join(spread, "hash")
        .where(~((F.col("doc_id") == F.col("first_id")) & (F.col("version") == F.col("first_version"))
                 & (F.col("at") == F.col("first_at"))))
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("at")).alias("_at"))
    )
    # What stays of a text are the runs of lines between removed ones.
    whole = F.array(F.struct(F.lit(-1).alias("after")))
    cuts = repeated.select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.size("_at").alias("_removed"),
        F.concat(whole, F.transform("_at", lambda at: F.struct(at.alias("after")))).alias("_runs"),
        F.concat("_at", F.array(F.lit(2**31 - 1))).alias("_ends"))
    cuts = cuts.select("_id", "_version", "_removed", F.zip_with("_runs", "_ends", lambda run, end: F.struct(
        (run["after"] + 2).alias("start"),
        (end - F.greatest(run["after"], F.lit(0)) - F.when(run["after"] < 0, 0).otherwise(1)).alias("length"),
    )).alias("_runs"))
    kept = F.transform(F.array(F.split("whole", "\n")), lambda every: F.array_join(F.flatten(
        F.transform("_runs", lambda run: F.slice(every, run["start"], run["length"]))), "\n"))[0]
    # The documents travel as one column, so that no name of theirs can clash.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("whole"))
    joined = rows.join(cuts, (F.col("id") == F.col("_id")) & (F.xxhash64("whole") == F.col("_version")), "left")
    return joined.select("row", F.when(F.col("_removed").isNull(), F.col("whole")).otherwise(kept).alias("rest"),
                         F.coalesce("_removed", F.lit(0)).alias("removed"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS,
                       doc_id: str = "doc_id", text: str = "text", site: str = "source") -> DataFrame:
    """The documents without repeated widespread lines and with a column ``lines_removed``, which replaces one of that name.

    Each line found on ``min_sites`` sites or more stays once, where it first
    occurs; lines of fewer than ``min_words`` words must be on SHORT_FACTOR times
    as many sites.  Line breaks and all other lines stay as they are.  Rows without
    an id or text pass through with 0; rows with the same id and text are treated alike.
    """
    columns = [F.col("rest").alias(text) if c == text else F.col("row").getField(c).alias(c)
               for c in docs.columns if c != "lines_removed"]
    return _cleaned(docs, min_sites, min_words, doc_id, text, site).select(*columns, F.col("removed").alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's id, remaining text and number of removed lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "lines_removed", "text")


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """The documents without repeated widespread lines, and without those that held nothing else."""
    cleaned = _cleaned(docs, MIN_SITES, MIN_WORDS, "doc_id", "text", "source").where("removed = 0 OR trim(rest) != ''")
    length = F.when(F.col("removed") > 0, F.length("rest").cast("long")).otherwise(F.col("row").getField("n_chars")) \
        if "n_chars" in docs.columns else None
    changed = {"text": F.col("rest"), "n_chars": length}
    return cleaned.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
