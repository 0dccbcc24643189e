"""What the ingests read, drop, set aside and write.

The counts of rows read come from the tables' own footers and those of rows
written from the written files, so only finding repeats reads a table again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sediment.plans import attributes, balances, changes, sites
from sediment.session import work_dir
from sediment.sources.tables import read_table

# Per table its ingest, the key of its clean rows, and the columns they must fill.
INGESTS: dict[str, tuple[Callable[..., DataFrame], list[str], list[str]]] = {
    "row_changes": (changes.row_changes_ingest, ["change_seq"], ["change_seq", "id", "dml_type", "load_dt"]),
    "daily_balances": (balances.daily_balances_ingest, ["acct_id", "d"], ["acct_id", "d"]),
    "attribute_log": (attributes.attribute_log_ingest, [], ["id", "load_dt", "attr"]),
    "site_hours": (sites.site_hours_ingest, ["user_id", "site", "ts_hour"], ["user_id", "site", "ts_hour", "num_of_events"]),
}


def check_clean(rows: DataFrame, name: str, key: list[str], filled: list[str]) -> None:
    """Raise an error if clean rows repeat a key or lack a value they must have."""
    missing = rows.filter(" OR ".join(f"{c} IS NULL" for c in filled))
    if not missing.isEmpty():
        raise ValueError(f"clean rows of {name} lack one of {', '.join(filled)}")
    if not rows.groupBy(*(key or rows.columns)).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty():
        raise ValueError(f"clean rows of {name} repeat {', '.join(key) or 'a row'}")


def ingest_row_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run the four ingests; per table the rows read, dropped as repeats, set
    aside and written.  Fails if what an ingest wrote is not clean."""
    out, counts = out or work_dir(spark, "ingest_row_counts"), []
    for name, (ingest, key, filled) in INGESTS.items():
        raw = read_table(spark, base, name)
        clean = ingest(spark, base, out=f"{out}/{name}")
        check_clean(clean, name, key, filled)
        aside = spark.read.parquet(f"{out}/{name}/quarantine").select(*raw.columns).distinct()
        read = raw.count()
        counts.append((name, read, read - raw.distinct().count(), aside.count(), clean.count()))
    return spark.createDataFrame(counts, "table_name STRING, rows_read BIGINT, rows_repeated BIGINT, rows_quarantined BIGINT, rows_written BIGINT")


INGEST_ROW_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM row_changes), repeated AS (SELECT change_seq FROM c GROUP BY 1 HAVING count(*) > 1),
c_bad AS (SELECT count(*) AS n FROM c WHERE dml_type IS NULL OR dml_type NOT IN ('I', 'U') OR id IS NULL
          OR change_seq IS NULL OR load_dt IS NULL OR change_seq IN (FROM repeated)),
b AS (SELECT DISTINCT * FROM daily_balances),
b_bad AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM b GROUP BY acct_id, d HAVING count(*) > 1)),
a AS (SELECT DISTINCT * FROM attribute_log),
a_bad AS (SELECT count(*) AS n FROM a WHERE attr IS NULL OR attr NOT IN ('attr1', 'attr2', 'attr3')),
s AS (SELECT DISTINCT * FROM site_hours),
t AS (SELECT 'row_changes' AS name, (SELECT count(*) FROM row_changes) AS read, (SELECT count(*) FROM c) AS once, (FROM c_bad) AS bad
  UNION ALL SELECT 'daily_balances', (SELECT count(*) FROM daily_balances), (SELECT count(*) FROM b), (FROM b_bad)
  UNION ALL SELECT 'attribute_log', (SELECT count(*) FROM attribute_log), (SELECT count(*) FROM a), (FROM a_bad))
SELECT name AS table_name, read AS rows_read, read - once AS rows_repeated, CAST(bad AS BIGINT) AS rows_quarantined,
  CAST(once - bad AS BIGINT) AS rows_written FROM t
UNION ALL SELECT 'site_hours', (SELECT count(*) FROM site_hours), (SELECT count(*) FROM site_hours) - (SELECT count(*) FROM s),
  (SELECT count(*) FROM s WHERE num_of_events IS NULL),
  (SELECT count(DISTINCT (user_id, site, date_trunc('hour', ts_hour))) FROM s WHERE num_of_events IS NOT NULL)
"""
