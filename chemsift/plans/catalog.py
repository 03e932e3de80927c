"""Catalog jobs: from the vendor's listing to the numbered catalog, and checks on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.operators import catalog as C
from chemsift.operators import smiles_text
from chemsift.operators.arrivals import classify
from chemsift.operators.properties import with_properties
from chemsift.sources import files
from chemsift.sources.files import read_table

LISTING_COLUMNS = ["smiles", "id", "library", "hac", "mw", "listed_at"]


def prepare_catalog(spark: SparkSession, listing_path: str, out_path: str) -> DataFrame:
    """Raw TSV listing (bz2 or plain) to the numbered catalog, written as gzip CSV.

    Columns are bound by header name, empty text is null, db_index is
    gap-free from 0 in (id, smiles) order.  The target folder is overwritten;
    the input is only read.  Returns the catalog read back from ``out_path``.
    """
    listing = files.scan_listing(spark, listing_path)
    files.write_numbered_csv(C.number_catalog(listing), out_path)
    return files.read_numbered_csv(spark, out_path)


def number_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows missing from the compound table, numbered after its largest key."""
    return C.new_listings(read_table(spark, tables_dir, "catalog_listing"),
                          read_table(spark, tables_dir, "compound_store"))


def preview_tail(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The last n rows of the numbered catalog of the listing."""
    listing = C.empty_to_null(read_table(spark, tables_dir, "catalog_listing").select("id", "smiles"),
                              "id", "smiles")
    return C.tail_of_numbering(listing, n)


def head_subset(spark: SparkSession, listing: DataFrame, out_path: str, n: int = 1_000_000) -> DataFrame:
    """Copy the first n listing rows, in file order, to one bz2 TSV file with a header.

    Returns the copied rows with their zero-based file line.
    """
    rows = C.head_rows(listing, n)
    # Timestamps keep their microseconds.
    exact = {name for name, kind in listing.dtypes if kind.startswith("timestamp")}
    ordered = rows.orderBy("line").select(*[
        F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if c in exact else F.col(c) for c in listing.columns])
    files.write_delimited(ordered, out_path, "\t", "bzip2", single_file=True)
    return rows.select("line", *listing.columns)


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SMILES texts listed under two or more distinct vendor ids."""
    return C.duplicate_listings(read_table(spark, tables_dir, "catalog_listing"))


def smiles_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Atom, bond, branch and ring-label tokens of every distinct listing SMILES."""
    return smiles_text.smiles_tokens(read_table(spark, tables_dir, "catalog_listing"))


def smiles_syntax_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic syntax check result for every distinct listing SMILES."""
    return smiles_text.syntax_check(read_table(spark, tables_dir, "catalog_listing"),
                                    read_table(spark, tables_dir, "element_valences"))


def listing_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing with its heavy atoms and weight from the SMILES, beside the vendor's values."""
    return with_properties(read_table(spark, tables_dir, "catalog_listing"),
                           read_table(spark, tables_dir, "element_valences"))


def arrivals_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrived row with its load outcome against the stored table."""
    return classify(read_table(spark, tables_dir, "catalog_arrivals"),
                    read_table(spark, tables_dir, "compound_store"))


def head_subset_of_listing(spark: SparkSession, tables_dir: str, n: int = 1_000_000) -> DataFrame:
    """head_subset over the listing table, written to a new folder under the checkpoint folder."""
    from chemsift import runtime

    listing = read_table(spark, tables_dir, "catalog_listing")
    return head_subset(spark, listing, runtime.scratch_path(spark, "head-subset"), n)


# Reference SQL (DuckDB) used by the tests.
NUMBER_NEW_LISTINGS_SQL = """
WITH fresh AS (
  SELECT l.id, l.smiles FROM catalog_listing l
  WHERE NOT EXISTS (SELECT 1 FROM compound_store s WHERE s.id = l.id AND s.smiles = l.smiles)),
m AS (SELECT coalesce(max(db_index), -1) AS m FROM compound_store)
SELECT m.m + row_number() OVER (ORDER BY id NULLS FIRST, smiles NULLS FIRST) AS db_index, id, smiles
FROM fresh, m
"""

PREVIEW_TAIL_SQL = """
WITH l AS (SELECT nullif(id, '') AS id, nullif(smiles, '') AS smiles FROM catalog_listing),
n AS (SELECT row_number() OVER (ORDER BY id NULLS FIRST, smiles NULLS FIRST) - 1 AS db_index, id, smiles FROM l)
SELECT db_index, id, smiles FROM n ORDER BY db_index DESC LIMIT 5
"""

DUPLICATE_LISTINGS_SQL = """
SELECT smiles, count(DISTINCT id) AS n_ids, count(*) AS n_rows, list_sort(list(DISTINCT id)) AS ids
FROM catalog_listing WHERE smiles IS NOT NULL AND smiles <> '' AND id IS NOT NULL
GROUP BY smiles HAVING count(DISTINCT id) >= 2
"""

SMILES_TOKENS_SQL = r"""
WITH d AS (SELECT DISTINCT smiles FROM catalog_listing WHERE smiles IS NOT NULL),
t AS (SELECT smiles, split_part(smiles, ' ', 1) AS core,
             regexp_extract_all(split_part(smiles, ' ', 1),
               '\[[^\]]+\]|Br|Cl|[BCNOPSFI]|[bcnops]|%[0-9]{2}|[0-9]|[-=#$:/\\.()]') AS toks FROM d),
c AS (SELECT * FROM t WHERE length(core) > 0 AND array_to_string(toks, '') = core)
SELECT smiles, (i - 1)::INTEGER AS pos, toks[i] AS token FROM c, range(1, len(toks) + 1) r(i)
"""
