"""chemsift: nearest-compound search over large catalogs, built on Spark.

The package turns a vendor's compound listing into a numbered catalog, attaches
1024-bit fingerprints, keeps them in a compound table, builds a sharded
sign-code (LSH) index, and answers top-k Tanimoto similarity requests, exactly
or through the index.  Every step is a DataFrame or Structured Streaming job.

Layout
------
functions/  column expressions: fingerprint bits, key parsing, SMILES tokens
sources/    readers and writers: TSV/CSV catalogs, compound table, index, JDBC
operators/  table operators: numbering, validity, sharding, search kernels,
            arrivals, molecule tables and circular features
plans/      end-to-end jobs taking (spark, tables_dir)
streaming/  restartable Structured Streaming jobs
"""

__all__ = ["settings"]
