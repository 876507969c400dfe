"""Clean sales dimensions (territories, salespersons, assignments) from packed landed records.

Cleaning order matters and is fixed here: trim outer spaces, repair transpositions of the whole
packed record (swaps can cross the tab and damage two fields, so fields are split only afterwards),
split on tabs, type and quarantine, then keep distinct accepted rows. Deduplicating before the repair
would erase the repeat counts the repair relies on.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import settings
from tidemark.operators.quarantine import cast_and_reject
from tidemark.operators.single_edits import one_edit_apart
from tidemark.operators.transpositions import AMBIGUOUS, REAL, REPAIRED, UNMATCHED, record_support, repair_map
from tidemark.plans.orders import CLEAN_SALES_LINES_SQL, CURRENT_ORDERS_SQL, clean_sales_lines, current_orders_of
from tidemark.sinks.catalog import replace_table
from tidemark.sources.packed import ASSIGNMENT, SALESPERSON, TERRITORY, packed_records
from tidemark.sources.tables import Tables

MIN_SUPPORT = 3

FIELDS = {
    TERRITORY: [("salesterritorykey", "int"), ("region", "string"), ("country", "string"), ("group", "string")],
    SALESPERSON: [("employeekey", "int"), ("employeeid", "bigint"), ("salesperson", "string"),
                  ("title", "string"), ("upn", "string")],
    ASSIGNMENT: [("employeekey", "int"), ("salesterritorykey", "int")],
}
REQUIRED = {
    TERRITORY: ["salesterritorykey"],
    SALESPERSON: ["employeekey", "employeeid"],
    ASSIGNMENT: ["employeekey", "salesterritorykey"],
}
TABLES = {
    TERRITORY: ("clean_territories", "quarantine_territories"),
    SALESPERSON: ("clean_salespersons", "quarantine_salespersons"),
    ASSIGNMENT: ("clean_assignments", "quarantine_assignments"),
}


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).landing_files


def trimmed_records(landing: DataFrame) -> DataFrame:
    """Packed records with leading and trailing U+0020 spaces removed (tabs and inner text kept)."""
    return packed_records(landing).withColumn("record", F.trim(F.col("record")))


def trim_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed records with outer spaces stripped, one row per record."""
    return trimmed_records(_landing(spark, tables_dir)).select("dataset", "file_name", "record_no", "record")


def unpack_delimited_of(records: DataFrame) -> DataFrame:
    header = F.split(F.col("header"), "\t", -1)
    parts = F.split(F.col("record"), "\t", -1)
    exploded = records.select("dataset", "file_name", "record_no", parts.alias("_parts"),
                              F.posexplode(header).alias("_pos", "_name"))
    return exploded.select(
        "dataset", "file_name", "record_no", (F.col("_pos") + 1).cast("int").alias("field_no"),
        F.lower(F.col("_name")).alias("field_name"),
        F.try_element_at(F.col("_parts"), (F.col("_pos") + 1).cast("int")).alias("value"),
    )


def unpack_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed packed records split on tabs: one row per record and header field."""
    return unpack_delimited_of(trimmed_records(_landing(spark, tables_dir)))


def cast_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed salesperson records (trimmed, not repaired) with the first reject reason of each."""
    records = trimmed_records(_landing(spark, tables_dir)).where(F.col("dataset") == SALESPERSON)
    typed = cast_and_reject(records.select("file_name", "record_no", "record"), "record",
                            FIELDS[SALESPERSON], REQUIRED[SALESPERSON])
    return typed.drop("record")


def deduplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed packed records per dataset with their number of occurrences."""
    return record_support(trimmed_records(_landing(spark, tables_dir)), "record", ["dataset"])


def repair_transpositions(spark: SparkSession, tables_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Each distinct packed record with its repaired value and status (real/repaired/unmatched/ambiguous)."""
    records = trimmed_records(_landing(spark, tables_dir))
    return repair_map(records, "record", ["dataset"], min_support).select(
        "dataset", "record", "support", "repaired", "status")


def repair_single_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that no swap repairs, mapped to the one frequent record with a character more, less or other than theirs."""
    settings.checkpoint_root(spark)
    known = repair_transpositions(spark, tables_dir).checkpoint()
    rare = known.where(F.col("status") == UNMATCHED).select("dataset", "record", "support")
    real = known.where(F.col("status") == REAL).select("dataset", F.col("record").alias("candidate"))
    found = (one_edit_apart(rare, real, "record", "candidate", ["dataset"]).groupBy("dataset", "record")
             .agg(F.count("*").alias("n"), F.min("candidate").alias("candidate")))
    status = F.when(F.col("n") == 1, REPAIRED).when(F.col("n") > 1, AMBIGUOUS).otherwise(UNMATCHED)
    return rare.join(found, ["dataset", "record"], "left").select(
        "dataset", "record", "support", F.when(F.col("n") == 1, F.col("candidate")).otherwise(F.col("record")).alias("repaired"), status.alias("status"))


def cleaned_dimension(landing: DataFrame, dataset: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Typed rows of one dataset after trim and repair, with ``reject_reason`` (null if accepted)."""
    records = trimmed_records(landing).where(F.col("dataset") == dataset)
    fixes = repair_map(records, "record", [], min_support).select("record", "repaired")
    repaired = records.join(fixes, "record", "left").select(
        "file_name", "record_no", F.coalesce("repaired", "record").alias("record"))
    return cast_and_reject(repaired, "record", FIELDS[dataset], REQUIRED[dataset])


def accepted_rows(typed: DataFrame, dataset: str) -> DataFrame:
    names = [name for name, _ in FIELDS[dataset]]
    return typed.where(F.col("reject_reason").isNull()).select(*names).distinct()


def _publish(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Write the accepted rows and the quarantine from one computation of the typed records."""
    typed = cleaned_dimension(_landing(spark, tables_dir), dataset).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table, quarantine = TABLES[dataset]
        published = replace_table(accepted_rows(typed, dataset), table)
        replace_table(typed.where(F.col("reject_reason").isNotNull())
                      .select("file_name", "record_no", "record", "reject_reason"), quarantine)
    finally:
        typed.unpersist()
    return published


def clean_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated territory table (rejects go to ``quarantine_territories``)."""
    return _publish(spark, tables_dir, TERRITORY)


def clean_salespersons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated salesperson table (rejects go to ``quarantine_salespersons``)."""
    return _publish(spark, tables_dir, SALESPERSON)


def clean_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, deduplicated salesperson-to-territory table (rejects go to ``quarantine_assignments``)."""
    return _publish(spark, tables_dir, ASSIGNMENT)


def _clean(spark: SparkSession, tables_dir: str, *datasets: str) -> list[DataFrame]:
    """The accepted rows of each dataset, from one reading of the landed files.

    They don't depend on how often a record is repeated, so each distinct one is repaired and typed once.
    """
    settings.checkpoint_root(spark)
    records = repair_map(trimmed_records(_landing(spark, tables_dir)), "record", ["dataset"], MIN_SUPPORT)
    known = records.select("dataset", F.col("repaired").alias("record")).distinct().checkpoint()
    return [accepted_rows(cast_and_reject(known.where(F.col("dataset") == name).select("record"), "record", FIELDS[name], REQUIRED[name]), name)
            for name in datasets]


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignments naming a salesperson or territory that does not exist."""
    assignments, people, places = _clean(spark, tables_dir, ASSIGNMENT, SALESPERSON, TERRITORY)
    people = people.select("employeekey").distinct().withColumn("_p", F.lit(True))
    places = places.select("salesterritorykey").distinct().withColumn("_t", F.lit(True))
    joined = assignments.join(people, "employeekey", "left").join(places, "salesterritorykey", "left")
    missing = (F.when(F.col("_p").isNull() & F.col("_t").isNull(), F.lit("both"))
               .when(F.col("_p").isNull(), F.lit("salesperson"))
               .when(F.col("_t").isNull(), F.lit("territory")))
    return joined.where(missing.isNotNull()).select("employeekey", "salesterritorykey", missing.alias("missing"))


def territory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct territories, salespersons and assignments per territory group (valid links only)."""
    assignments, people, places = _clean(spark, tables_dir, ASSIGNMENT, SALESPERSON, TERRITORY)
    people = people.select("employeekey").distinct()
    places = places.select("salesterritorykey", "group").distinct()
    linked = assignments.join(people, "employeekey").join(places, "salesterritorykey")
    return linked.groupBy("group").agg(
        F.count_distinct("salesterritorykey").alias("territories"),
        F.count_distinct("employeekey").alias("salespersons"),
        F.count_distinct("employeekey", "salesterritorykey").alias("assignments"),
    )


def orders_outside_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders booked by a salesperson in a territory that salesperson is not assigned to."""
    orders = current_orders_of(Tables(spark, tables_dir).sales_orders).where(
        F.col("employeekey").isNotNull() & F.col("salesterritorykey").isNotNull())
    assignments = _clean(spark, tables_dir, ASSIGNMENT)[0].select(
        F.col("employeekey").cast("bigint").alias("employeekey"),
        F.col("salesterritorykey").cast("bigint").alias("salesterritorykey"))
    outside = orders.join(assignments, ["employeekey", "salesterritorykey"], "left_anti")
    per_person = assignments.groupBy("employeekey").agg(
        F.count_distinct("salesterritorykey").alias("assigned_territories"))
    return outside.join(per_person, "employeekey", "left").select(
        "salesorderkey", "employeekey", "salesterritorykey", "order_date",
        F.coalesce("assigned_territories", F.lit(0).cast("bigint")).alias("assigned_territories"))


def sales_by_territory_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly net sales and orders per territory group and country.

    Lines are summed per (territory, year) before the territory list is joined: a territory holds a
    large share of all lines, so joining lines directly would make each territory one hot join key.
    Every order has exactly one territory, so distinct orders per territory add up exactly per group.
    """
    lines = clean_sales_lines(spark, tables_dir)
    per_territory = lines.groupBy("salesterritorykey", F.year("order_date").alias("year")).agg(
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("salesorderkey").alias("orders"),
    )
    places = _clean(spark, tables_dir, TERRITORY)[0].groupBy("salesterritorykey").agg(
        F.min(F.struct("group", "country")).alias("_g"))
    places = places.select(F.col("salesterritorykey").cast("bigint").alias("salesterritorykey"),
                           F.col("_g.group").alias("group"), F.col("_g.country").alias("country"))
    joined = per_territory.join(places, "salesterritorykey", "left")
    return joined.groupBy("group", "country", "year").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def salesperson_territory_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue each salesperson books inside and outside their assigned territories.

    Lines are summed per (salesperson, territory, month) first, so the join with the assignment list
    sees one row per combination rather than every line. A salesperson with no assignments books
    everything outside.
    """
    lines = clean_sales_lines(spark, tables_dir).where(
        F.col("employeekey").isNotNull() & F.col("salesterritorykey").isNotNull())
    per = lines.groupBy("employeekey", "salesterritorykey", F.trunc(F.to_date("order_date"), "month").alias("Month")
                        ).agg(F.sum("net_amount").alias("revenue"))
    assigned = _clean(spark, tables_dir, ASSIGNMENT)[0].select(
        F.col("employeekey").cast("bigint").alias("employeekey"),
        F.col("salesterritorykey").cast("bigint").alias("salesterritorykey"),
        F.lit(True).alias("_assigned")).distinct()
    flagged = per.join(assigned, ["employeekey", "salesterritorykey"], "left")
    inside = F.col("_assigned").isNotNull()
    out = flagged.groupBy("employeekey", "Month").agg(
        F.coalesce(F.sum(F.when(inside, F.col("revenue"))), F.lit(0.0)).alias("revenue_inside"),
        F.coalesce(F.sum(F.when(~inside, F.col("revenue"))), F.lit(0.0)).alias("revenue_outside"),
    )
    total = F.col("revenue_inside") + F.col("revenue_outside")
    return out.withColumn("outside_share", F.when(total != 0, F.col("revenue_outside") / total))


# ---------------------------------------------------------------------------------------------
# The same jobs stated in SQL (DuckDB dialect), compared with the Spark jobs by the tests
# ---------------------------------------------------------------------------------------------

PACKED_RECORDS_SQL = r"""
WITH f AS (
  SELECT file_name,
         CASE WHEN regexp_matches(file_name, '^Region_dirty\.json$') THEN 'territory'
              WHEN regexp_matches(file_name, '^Salesperson_dirty_[^/]*\.json$') THEN 'salesperson'
              WHEN regexp_matches(file_name, '^SalespersonRegion_dirty_[^/]*\.json$') THEN 'assignment'
         END AS dataset,
         CAST(content AS JSON) AS doc
  FROM landing_files WHERE json_valid(content)
),
e AS (
  SELECT dataset, file_name, CAST(i AS INTEGER) AS record_no, json_extract(doc, '$[' || i || ']') AS elem
  FROM f, range(CAST(json_array_length(doc) AS BIGINT)) t(i)
  WHERE dataset IS NOT NULL AND json_type(doc) = 'ARRAY'
)
SELECT dataset, file_name, record_no, json_keys(elem)[1] AS header,
       trim(elem ->> json_keys(elem)[1], ' ') AS record
FROM e
"""

TRIM_VALUES_SQL = f"SELECT dataset, file_name, record_no, record FROM ({PACKED_RECORDS_SQL})"

DEDUPLICATE_RECORDS_SQL = f"""
SELECT dataset, record, count(*) AS support FROM ({PACKED_RECORDS_SQL}) WHERE record IS NOT NULL GROUP BY 1, 2
"""

UNPACK_DELIMITED_SQL = f"""
WITH p AS ({PACKED_RECORDS_SQL}),
k AS (SELECT *, unnest(range(1, len(string_split(header, chr(9))) + 1)) AS k FROM p)
SELECT dataset, file_name, record_no, CAST(k AS INTEGER) AS field_no,
       lower(string_split(header, chr(9))[k]) AS field_name,
       string_split(record, chr(9))[k] AS value
FROM k
"""

CAST_AND_QUARANTINE_SQL = f"""
WITH p AS (SELECT file_name, record_no, record, string_split(record, chr(9)) AS parts
           FROM ({PACKED_RECORDS_SQL}) WHERE dataset = 'salesperson'),
f AS (SELECT file_name, record_no, record, parts[1] AS ek, parts[2] AS eid, parts[3] AS salesperson,
             parts[4] AS title, parts[5] AS upn FROM p),
t AS (SELECT *, CASE WHEN regexp_full_match(ek, '-?[0-9]+') THEN TRY_CAST(ek AS INTEGER) END AS employeekey,
                CASE WHEN regexp_full_match(eid, '-?[0-9]+') THEN TRY_CAST(eid AS BIGINT) END AS employeeid
      FROM f)
SELECT file_name, record_no, employeekey, employeeid, salesperson, title, upn,
       CASE WHEN record IS NULL OR record = '' THEN 'blank'
            WHEN ek IS NULL OR ek = '' OR eid IS NULL OR eid = '' THEN 'missing_required'
            WHEN employeekey IS NULL OR employeeid IS NULL THEN 'bad_type' END AS reject_reason
FROM t
"""

REPAIR_TRANSPOSITIONS_SQL = f"""
WITH s AS (SELECT dataset, record, count(*) AS support FROM ({PACKED_RECORDS_SQL})
           WHERE record IS NOT NULL GROUP BY 1, 2),
reals AS (SELECT dataset, record AS candidate FROM s WHERE support >= 3),
sw AS (SELECT dataset, record,
              substring(record, 1, p - 1) || substring(record, p + 1, 1) || substring(record, p, 1)
              || substring(record, p + 2) AS candidate
       FROM (SELECT dataset, record, unnest(range(1, length(record))) AS p FROM s
             WHERE support < 3 AND length(record) >= 2)),
m AS (SELECT sw.dataset, sw.record, count(DISTINCT reals.candidate) AS n, min(reals.candidate) AS hit
      FROM sw JOIN reals ON reals.dataset = sw.dataset AND reals.candidate = sw.candidate GROUP BY 1, 2)
SELECT s.dataset, s.record, s.support,
       CASE WHEN s.support >= 3 THEN s.record WHEN m.n = 1 THEN m.hit ELSE s.record END AS repaired,
       CASE WHEN s.support >= 3 THEN 'real' WHEN m.n = 1 THEN 'repaired' WHEN m.n > 1 THEN 'ambiguous'
            ELSE 'unmatched' END AS status
FROM s LEFT JOIN m ON m.dataset = s.dataset AND m.record = s.record
"""


def _clean_sql(dataset: str) -> str:
    """SQL of one cleaned dimension: trimmed, repaired, split, typed, rejects removed, distinct."""
    fields = FIELDS[dataset]
    sql_type = {"int": "INTEGER", "bigint": "BIGINT"}
    raw = ", ".join(f"parts[{i + 1}] AS raw_{name}" for i, (name, _) in enumerate(fields))
    typed = ", ".join(
        (f"CASE WHEN regexp_full_match(raw_{name}, '-?[0-9]+') THEN TRY_CAST(raw_{name} AS {sql_type[t]}) END"
         if t in sql_type else f"raw_{name}") + f' AS "{name}"'
        for name, t in fields)
    missing = " OR ".join(f"raw_{name} IS NULL OR raw_{name} = ''" for name in REQUIRED[dataset])
    bad = " OR ".join(f'(raw_{name} IS NOT NULL AND "{name}" IS NULL)' for name, t in fields if t in sql_type)
    names = ", ".join(f'"{name}"' for name, _ in fields)
    return f"""
WITH p AS (SELECT * FROM ({PACKED_RECORDS_SQL}) WHERE dataset = '{dataset}'),
r AS (SELECT * FROM ({REPAIR_TRANSPOSITIONS_SQL}) WHERE dataset = '{dataset}'),
x AS (SELECT coalesce(r.repaired, p.record) AS record FROM p LEFT JOIN r ON r.record = p.record),
s AS (SELECT record, {raw} FROM (SELECT record, string_split(record, chr(9)) AS parts FROM x)),
t AS (SELECT *, {typed} FROM s)
SELECT DISTINCT {names} FROM t
WHERE NOT (record IS NULL OR record = '') AND NOT ({missing}) AND NOT ({bad})
"""


CLEAN_TERRITORIES_SQL = _clean_sql(TERRITORY)
CLEAN_SALESPERSONS_SQL = _clean_sql(SALESPERSON)
CLEAN_ASSIGNMENTS_SQL = _clean_sql(ASSIGNMENT)

ORPHAN_KEYS_SQL = f"""
WITH a AS ({CLEAN_ASSIGNMENTS_SQL}), sp AS ({CLEAN_SALESPERSONS_SQL}), te AS ({CLEAN_TERRITORIES_SQL}),
f AS (SELECT a.employeekey, a.salesterritorykey,
             a.employeekey IN (SELECT employeekey FROM sp) AS has_p,
             a.salesterritorykey IN (SELECT salesterritorykey FROM te) AS has_t FROM a)
SELECT employeekey, salesterritorykey,
       CASE WHEN NOT has_p AND NOT has_t THEN 'both' WHEN NOT has_p THEN 'salesperson' ELSE 'territory' END AS missing
FROM f WHERE NOT (has_p AND has_t)
"""

TERRITORY_COVERAGE_SQL = f"""
WITH a AS ({CLEAN_ASSIGNMENTS_SQL}), sp AS ({CLEAN_SALESPERSONS_SQL}), te AS ({CLEAN_TERRITORIES_SQL}),
l AS (SELECT DISTINCT a.employeekey, a.salesterritorykey, te."group"
      FROM a JOIN (SELECT DISTINCT employeekey FROM sp) p USING (employeekey)
             JOIN (SELECT DISTINCT salesterritorykey, "group" FROM te) te USING (salesterritorykey))
SELECT "group", count(DISTINCT salesterritorykey) AS territories, count(DISTINCT employeekey) AS salespersons,
       count(*) AS assignments
FROM l GROUP BY 1
"""

ORDERS_OUTSIDE_ASSIGNMENT_SQL = f"""
WITH o AS ({CURRENT_ORDERS_SQL}), a AS ({CLEAN_ASSIGNMENTS_SQL}),
per AS (SELECT employeekey, count(DISTINCT salesterritorykey) AS n FROM a GROUP BY 1)
SELECT o.salesorderkey, o.employeekey, o.salesterritorykey, o.order_date,
       coalesce(per.n, 0) AS assigned_territories
FROM o LEFT JOIN per ON per.employeekey = o.employeekey
WHERE o.employeekey IS NOT NULL AND o.salesterritorykey IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM a WHERE a.employeekey = o.employeekey AND a.salesterritorykey = o.salesterritorykey)
"""

SALES_BY_TERRITORY_GROUP_SQL = f"""
WITH l AS ({CLEAN_SALES_LINES_SQL}), te AS ({CLEAN_TERRITORIES_SQL}),
g AS (SELECT salesterritorykey, min(struct_pack(g := "group", c := country)) AS gc FROM te GROUP BY 1)
SELECT g.gc.g AS "group", g.gc.c AS country, year(l.order_date) AS year, sum(l.net_amount) AS revenue,
       count(DISTINCT l.salesorderkey) AS orders
FROM l LEFT JOIN g ON g.salesterritorykey = l.salesterritorykey GROUP BY 1, 2, 3
"""

SALESPERSON_TERRITORY_COMPLIANCE_SQL = f"""
WITH l AS ({CLEAN_SALES_LINES_SQL}), a AS ({CLEAN_ASSIGNMENTS_SQL}),
f AS (SELECT l.employeekey, CAST(date_trunc('month', l.order_date) AS DATE) AS Month, l.net_amount,
             EXISTS (SELECT 1 FROM a WHERE a.employeekey = l.employeekey
                     AND a.salesterritorykey = l.salesterritorykey) AS inside
      FROM l WHERE l.employeekey IS NOT NULL AND l.salesterritorykey IS NOT NULL),
m AS (SELECT employeekey, Month, coalesce(sum(net_amount) FILTER (WHERE inside), 0.0) AS revenue_inside,
             coalesce(sum(net_amount) FILTER (WHERE NOT inside), 0.0) AS revenue_outside FROM f GROUP BY 1, 2)
SELECT *, CASE WHEN revenue_inside + revenue_outside <> 0
               THEN revenue_outside / (revenue_inside + revenue_outside) END AS outside_share FROM m
"""
