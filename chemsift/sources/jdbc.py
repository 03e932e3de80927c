"""The compound table in a relational database, over JDBC.

The caller provides the database: a JDBC URL, a driver class on the Spark
classpath and connection properties.  Nothing here starts a database.

* :func:`load_compounds` creates the target table with ``db_index`` as primary
  key when it is missing, checks the new keys (null, repeated, already stored)
  before writing, and appends in batches of ``batch_size`` rows with the
  fingerprint as bytes.  A refused load writes nothing.
* :func:`scan_compounds` reads ``(db_index, fingerprints)`` past a checkpoint
  in parallel key ranges: the key bounds are read first, then Spark issues one
  range query per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.sources.compound_table import KeyConflict, key_problems

# Column types for the target table; the fingerprint column holds any length.
DEFAULT_DDL = (
    "db_index BIGINT NOT NULL PRIMARY KEY, id VARCHAR(4000), smiles VARCHAR(32672), "
    "fingerprints VARCHAR(32672) FOR BIT DATA"
)


def _connection(spark: SparkSession, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def ensure_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                 ddl: str = DEFAULT_DDL) -> None:
    """Create ``table`` with a primary key on db_index unless it exists (driver-side DDL)."""
    conn = _connection(spark, url, properties or {})
    try:
        meta = conn.getMetaData()
        found = False
        for name in {table, table.upper(), table.lower()}:
            rs = meta.getTables(None, None, name, None)
            found = found or rs.next()
            rs.close()
        if not found:
            stmt = conn.createStatement()
            stmt.executeUpdate(f"CREATE TABLE {table} ({ddl})")
            stmt.close()
    finally:
        conn.close()


def read_keys(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load().select(F.col("DB_INDEX").alias("db_index")))


def load_compounds(spark: SparkSession, rows: DataFrame, url: str, table: str,
                   properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``rows`` (db_index, id, smiles, fingerprints) to the database table in batches."""
    props = properties or {}
    ensure_table(spark, url, table, props)
    problems = key_problems(rows.select("db_index"), read_keys(spark, url, table, props)).limit(20).collect()
    if problems:
        raise KeyConflict([tuple(r) for r in problems])
    (rows.select("db_index", "id", "smiles", "fingerprints")
     .write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**props).mode("append").save())


def scan_compounds(spark: SparkSession, url: str, table: str, last: int = -1,
                   properties: dict | None = None, partitions: int = 8,
                   fetch_size: int = 10_000) -> DataFrame:
    """(db_index, fingerprints) of rows with db_index > ``last``, read in parallel key ranges."""
    props = properties or {}
    query = f"(SELECT db_index, fingerprints FROM {table} WHERE db_index > {int(last)}) AS pending"
    bounds = (spark.read.format("jdbc").option("url", url).options(**props)
              .option("query", f"SELECT MIN(db_index) AS lo, MAX(db_index) AS hi FROM {table} "
                               f"WHERE db_index > {int(last)}")
              .load().collect()[0])
    lo, hi = bounds[0], bounds[1]
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
              .option("fetchsize", fetch_size).options(**props))
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", "db_index").option("lowerBound", int(lo))
                  .option("upperBound", int(hi) + 1).option("numPartitions", partitions))
    df = reader.load()
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
