"""Jobs over a shop's users and transactions (``shoppers``, ``purchases``),
both exported as tab-separated text.

Products 1 to 20 take a fifth of all purchases and about 2% of purchases
name no known shopper, so joins keep every purchase (left joins) and per-key
work is reduced map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.cleaning import assign_surrogate_key, band_values, blank_null, parse_money, snake_case_columns, title_case
from tablekit.operators.joins import distinct_count_after_join, join_right
from tablekit.operators.maintenance import delete_where, upsert
from tablekit.operators.nested import explode_delimited, nest_children
from tablekit.operators.quality import column_diff, quality_report, table_diff
from tablekit.operators.setops import except_rows, union_tagged
from tablekit.operators.windows import bucket, global_row_number, running_values
from tablekit.session import cut_lineage, work_path
from tablekit.sources.files import NULL_TOKEN, csv_read, external_text_table, from_local, lines_to_table, partitioned_table
from tablekit.sources.tables import load_table

SHOPPER_COLUMNS = ["id", "email", "language", "location"]
PURCHASE_COLUMNS = ["transaction_id", "product_id", "user_id", "amount", "description"]
SHOPPER_SCHEMA = "id bigint, email string, language string, location string"
PURCHASE_SCHEMA = "transaction_id bigint, product_id bigint, user_id bigint, amount string, description string"

# An e-mail-like value: text, an @, more text, no spaces around the @.
EMAIL_PATTERN = "[^@ ]+@[^@ ]+"

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

SHOPPER_PURCHASE_DOCUMENTS_SQL = """
SELECT s.id, s.email, s.language, s.location,
       list({'transaction_id': p.transaction_id, 'product_id': p.product_id, 'amount': p.amount,
             'description': p.description} ORDER BY p.transaction_id) AS purchases,
       CAST(count(*) AS INTEGER) AS n_purchases
FROM shoppers s JOIN purchases p ON p.user_id = s.id
GROUP BY s.id, s.email, s.language, s.location
"""

PURCHASE_AMOUNT_BANDS_SQL = """
SELECT transaction_id, v AS amount_value,
       CASE WHEN v IS NULL THEN NULL WHEN v > 1000 THEN 'High' ELSE 'Low' END AS band
FROM (SELECT transaction_id,
             CASE WHEN trim(replace(replace(amount, '$', ''), ',', '')) <> ''
                  THEN TRY_CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18, 2)) END AS v
      FROM purchases)
"""


def _quality_row(col: str, is_text: bool) -> str:
    v = f"CAST({col} AS VARCHAR)"
    non_empty = f"{col} IS NOT NULL AND length({v}) > 0" if is_text else f"{col} IS NOT NULL"
    return f"""
SELECT '{col}' AS column_name, CAST(count_if({col} IS NULL) AS BIGINT) AS n_null,
       CAST(count_if({non_empty}) AS BIGINT) AS n_non_empty,
       (SELECT CAST(count_if(n > 1) AS BIGINT) FROM (SELECT count(*) AS n FROM shoppers GROUP BY {col})) AS n_duplicate_values,
       (SELECT CAST(count_if(n = 1) AS BIGINT) FROM (SELECT count(*) AS n FROM shoppers GROUP BY {col})) AS n_unique_values,
       CAST(count_if(regexp_matches({v}, '{EMAIL_PATTERN}')) AS BIGINT) AS n_email_like
FROM shoppers"""


SHOPPERS_QUALITY_REPORT_SQL = "\nUNION ALL".join(
    _quality_row(c, t) for c, t in [("id", False), ("email", True), ("language", True), ("location", True)]
)


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


SHOPPERS_CLEAN_SQL = f"""
SELECT id, trim(email) AS email,
       CASE WHEN language IS NULL OR language = 'null' THEN '' ELSE {_title('trim(language)')} END AS language,
       CASE WHEN location IS NULL OR location = 'null' THEN '' ELSE {_title('trim(location)')} END AS location
FROM shoppers
"""

SHOPPER_SURROGATE_KEYS_SQL = """
SELECT CAST(26031007 AS BIGINT) * 1000000 + row_number() OVER (ORDER BY id) AS sys_sk, id, email, language, location
FROM shoppers
"""

PURCHASES_DELETE_WHERE_SQL = """
SELECT p.*, (SELECT CAST(count(*) AS BIGINT) FROM purchases WHERE user_id NOT IN (SELECT id FROM shoppers)) AS n_deleted
FROM purchases p WHERE p.user_id IN (SELECT id FROM shoppers)
"""

PURCHASES_DESCRIPTION_EXPLODE_SQL = """
SELECT transaction_id, CAST(i - 1 AS INTEGER) AS pos, trim(string_split(description, chr(9))[i]) AS piece
FROM purchases, LATERAL (SELECT unnest(generate_series(1, len(string_split(description, chr(9)))))) AS t(i)
WHERE description IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "shoppers")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "purchases")


def shopper_purchase_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per shopper with their purchases sorted by transaction id."""
    p = purchases(spark, data_dir).withColumnRenamed("user_id", "id")
    docs = nest_children(
        shoppers(spark, data_dir),
        "id",
        {"purchases": (p, ["transaction_id", "product_id", "amount", "description"], ["transaction_id"])},
    )
    return docs.select(*SHOPPER_COLUMNS, "purchases", F.size("purchases").alias("n_purchases"))


def purchase_amount_bands(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    """Money text as a decimal and a High/Low band around ``threshold``."""
    p = purchases(spark, data_dir).select("transaction_id", parse_money(F.col("amount")).alias("amount_value"))
    return p.select("transaction_id", "amount_value", band_values(F.col("amount_value"), threshold).alias("band"))


def shoppers_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, non-empty values, duplicated and unique values and e-mail-like
    values per shopper column, from one scan."""
    return quality_report(shoppers(spark, data_dir), EMAIL_PATTERN, pattern_col="n_email_like")


def clean_shoppers(df: DataFrame) -> DataFrame:
    """Blank nulls, trim and title-case language and location, trim e-mails,
    snake-case the column names."""
    out = df.select(
        "id",
        F.trim("email").alias("email"),
        *[F.when(F.col(c).isNull() | (F.col(c) == "null"), F.lit("")).otherwise(title_case(F.trim(c))).alias(c)
          for c in ["language", "location"]],
    )
    return snake_case_columns(out)


def shoppers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidied shopper text."""
    return clean_shoppers(shoppers(spark, data_dir))


def shopper_surrogate_keys(spark: SparkSession, data_dir: str,
                           run_ts: dt.datetime = dt.datetime(2026, 3, 10, 7, tzinfo=dt.timezone.utc),
                           width: int = 6) -> DataFrame:
    """Prepend ``sys_sk``: load hour ``yyMMddHH`` times 10^width plus the row number by id."""
    return assign_surrogate_key(shoppers(spark, data_dir), "id", run_ts, width)


def purchases_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete purchases of unknown shoppers, write the next table state and
    return it with the number of rows deleted."""
    p = purchases(spark, data_dir)
    known = shoppers(spark, data_dir).select(F.col("id").alias("user_id")).distinct()
    deleted, kept = delete_where(p, keys=known, on=["user_id"])
    path = work_path(spark, "purchases_next")
    kept.select(*PURCHASE_COLUMNS).write.mode("errorifexists").parquet(path)
    n_deleted = deleted.count()
    return spark.read.parquet(path).withColumn("n_deleted", F.lit(n_deleted).cast("bigint"))


def purchases_description_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trimmed row per tab-separated piece of each description, with its position."""
    p = purchases(spark, data_dir).select("transaction_id", "description")
    out = explode_delimited(p, "description", "\t", pos="pos", out="piece")
    return out.select("transaction_id", F.col("pos").cast("int"), "piece")


# Library parts of jobs whose inputs are exports (tab-separated files,
# snapshots and change batches); the exports are passed in.


def buyer_locations(spark: SparkSession, purchases_tsv: str, shoppers_tsv: str, out_dir: str,
                    null_value: str = NULL_TOKEN) -> DataFrame:
    """Distinct buyer locations per product from tab-separated purchase and
    user files; an unknown buyer (or null location) counts as one location
    and ``''`` as another. The result is written as text lines
    ``product_id<TAB>n_locations`` and returned read back. ``null_value`` is
    the files' null token, so that null and empty locations stay apart."""
    p = csv_read(spark, purchases_tsv, PURCHASE_SCHEMA, sep="\t", null_value=null_value)
    s = csv_read(spark, shoppers_tsv, SHOPPER_SCHEMA, sep="\t", null_value=null_value)
    counts = distinct_count_after_join(p, s, "user_id", "id", "product_id", "location", out="n_locations")
    counts.select(F.concat_ws("\t", "product_id", "n_locations").alias("value")).write.mode("errorifexists").text(out_dir)
    back = spark.read.text(out_dir)
    parts = F.split("value", "\t")
    return back.select(F.get(parts, 0).cast("bigint").alias("product_id"),
                       F.get(parts, 1).cast("bigint").alias("n_locations"))


def purchases_from_tsv_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed purchases from tab-joined lines: ids converted (null when not a
    number), the fourth piece the amount, the fifth and any later pieces the
    description (tabs kept); empty text becomes null."""
    return lines_to_table(
        lines, col,
        [("transaction_id", "bigint"), ("product_id", "bigint"), ("user_id", "bigint"), ("amount", "string"),
         ("description", "string")],
        sep="\t", trim=False, rest_joined=True, empty_as_null=True,
    )


def merge_shoppers(target: DataFrame, changes: DataFrame, out_dir: str, update_cols=("location",)) -> DataFrame:
    """Upsert a batch of shopper changes (rejecting repeated ids), write the
    new table state to ``out_dir`` and return it."""
    nxt = upsert(target.select(*SHOPPER_COLUMNS), changes.select(*SHOPPER_COLUMNS), ["id"], list(update_cols))
    nxt.write.mode("errorifexists").parquet(out_dir)
    return target.sparkSession.read.parquet(out_dir)


def blank_clean(df: DataFrame) -> DataFrame:
    """Every column as text; null and the text 'null' become '', others trimmed."""
    return df.select(*[blank_null(F.col(c).cast("string")).alias(c) for c in df.columns])


def shopper_table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cleaned rows whose counts differ between two shopper tables."""
    return table_diff(left.select(*SHOPPER_COLUMNS), right.select(*SHOPPER_COLUMNS), normalize=blank_clean)


def shopper_column_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per column, values found on one side only."""
    return column_diff(left.select(*SHOPPER_COLUMNS), right.select(*SHOPPER_COLUMNS))


def shopper_union_except(first: DataFrame, second: DataFrame) -> DataFrame:
    """Distinct rows of the first snapshot missing from the second, with the
    row count of the two snapshots' tagged union on every row."""
    a, b = first.select(*SHOPPER_COLUMNS), second.select(*SHOPPER_COLUMNS)
    n_union = union_tagged(a, b).agg(F.count(F.lit(1)).alias("n_union"))
    return except_rows(a, b).crossJoin(n_union)


def shoppers_per_language_from_files(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Declare a catalog table over tab-separated shopper files (a new table
    per run unless ``table`` names it) and count shoppers per language with SQL."""
    table = table or f"shoppers_export_{uuid.uuid4().hex[:12]}"
    external_text_table(spark, table, "id bigint, email string, language string, location string", folder, sep="\t")
    return spark.sql(f"SELECT language, count(*) AS n_shoppers FROM {table} GROUP BY language")


SHOPPERS_COUNT_NON_EMPTY_SQL = """
SELECT 'id' AS name, CAST(count(id) AS BIGINT) AS count FROM shoppers
UNION ALL SELECT 'email', CAST(count_if(length(email) > 0) AS BIGINT) FROM shoppers
UNION ALL SELECT 'language', CAST(count_if(length(language) > 0) AS BIGINT) FROM shoppers
UNION ALL SELECT 'location', CAST(count_if(length(location) > 0) AS BIGINT) FROM shoppers
"""


def shoppers_count_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper column, values that are not null and not empty (spaces
    count as content), from one aggregation."""
    from tablekit.operators.quality import count_non_empty

    return count_non_empty(shoppers(spark, data_dir).select(*SHOPPER_COLUMNS)).select(
        "name", F.col("count").cast("bigint")
    )


PURCHASES_PRODUCT_CATALOGUE_SQL = r"""
WITH b AS (
  SELECT product_id, description AS d,
         CASE WHEN contains(description, chr(9))
              THEN trim(substr(description, strpos(description, chr(9)) + 1), E' \t\r\n') ELSE '' END AS brand
  FROM purchases
),
i AS (
  SELECT product_id, brand,
         lower(trim(regexp_replace(CASE WHEN brand = '' THEN d ELSE replace(trim(d, E' \t\r\n'), brand, '') END,
                                   '[ \t\r\n]+', ' ', 'g'))) AS item
  FROM b
),
n AS (
  SELECT product_id, item, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, item) AS r
  FROM i WHERE regexp_matches(item, '[\p{L}\p{N}]') GROUP BY product_id, item
)
SELECT i.product_id, any_value(n.item) AS item,
       count(DISTINCT CASE WHEN regexp_matches(i.item, '[\p{L}\p{N}]') THEN i.item END) AS n_items,
       count(DISTINCT nullif(i.brand, '')) AS n_brands, count(*) AS n_purchases
FROM i LEFT JOIN n ON n.product_id = i.product_id AND n.r = 1 GROUP BY i.product_id
"""


def purchases_product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean item name per product, from descriptions such as
    ``Tent<TAB>Brand``: the name most of its purchases have once the brand is
    taken out, with the numbers of different names and brands.

    Names and brands are counted in one aggregate, so a product with a large
    share of all purchases is reduced before it meets in one task.
    """
    space = F.lit(" \t\r\n")
    text, tab = F.coalesce("description", F.lit("")), F.instr(F.coalesce("description", F.lit("")), "\t")
    brand = F.when(tab > 0, F.btrim(F.substring(text, tab + 1, F.length(text)), space)).otherwise("")
    branded = purchases(spark, data_dir).select("product_id", F.btrim(text, space).alias("text"), brand.alias("brand"))
    item = F.lower(F.trim(F.regexp_replace(F.replace("text", "brand", F.lit("")), "[ \t\r\n]+", " ")))
    item = F.when(item.rlike(r"[\p{L}\p{N}]"), item).otherwise("")
    words = branded.select("product_id", F.posexplode(F.array(item, "brand")).alias("is_brand", "word"))
    counts = words.groupBy("product_id", "is_brand", "word").agg(F.count("*").alias("n"))
    named = (F.col("is_brand") == 0) & (F.col("word") != "")
    return counts.groupBy("product_id").agg(
        F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "word")))["word"].alias("item"),
        F.count_if(named).alias("n_items"),
        F.count_if((F.col("is_brand") == 1) & (F.col("word") != "")).alias("n_brands"),
        F.sum(F.when(F.col("is_brand") == 0, F.col("n"))).alias("n_purchases"),
    )


SHOP_SALES_BY_COUNTRY_SQL = """
WITH s AS (SELECT id, min(nullif(upper(trim(location)), '')) AS country FROM shoppers GROUP BY id)
SELECT coalesce(s.country, 'UNKNOWN') AS country, count(*) AS n_purchases, count(DISTINCT p.user_id) AS n_buyers,
       CAST(coalesce(sum(CASE WHEN trim(replace(replace(amount, '$', ''), ',', '')) <> ''
                              THEN TRY_CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18, 2)) END), 0)
            AS DECIMAL(28, 2)) AS revenue
FROM purchases p LEFT JOIN s ON s.id = p.user_id GROUP BY 1
"""


def shop_sales_by_country(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Save every purchase with its buyer's country as a catalog table
    partitioned by country, and report purchases, buyers and revenue from it.

    Buyers that are not on file or have no location count as ``UNKNOWN``. An
    id on file more than once takes its first location in text order. Without
    ``table`` each run makes a table of its own; an existing table is an error.
    """
    country = F.upper(F.trim("location"))
    on_file = shoppers(spark, data_dir).groupBy(F.col("id").alias("user_id")).agg(F.min(F.when(country != "", country)).alias("country"))
    sales = purchases(spark, data_dir).join(on_file, "user_id", "left").select(
        "transaction_id", "product_id", "user_id", parse_money(F.col("amount")).alias("amount_value"),
        F.coalesce("country", F.lit("UNKNOWN")).alias("country"),
    )
    table = table or f"sales_by_country_{uuid.uuid4().hex[:12]}"
    partitioned_table(sales.hint("rebalance", "country"), table, ["country"])
    return spark.table(table).groupBy("country").agg(
        F.count("*").alias("n_purchases"),
        F.count_distinct("user_id").alias("n_buyers"),
        F.coalesce(F.sum("amount_value"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH r AS (
  SELECT product_id, CAST(coalesce(sum(amount_value), 0) AS DECIMAL(28, 2)) AS revenue
  FROM purchases JOIN ({PURCHASE_AMOUNT_BANDS_SQL}) USING (transaction_id) GROUP BY 1
), k AS (
  SELECT *, row_number() OVER w AS revenue_rank, CAST(sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 2)) AS running_revenue
  FROM r WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT *, CASE WHEN (running_revenue - revenue) * 100 < (SELECT sum(revenue) FROM r) * 80 THEN 'A'
               WHEN (running_revenue - revenue) * 100 < (SELECT sum(revenue) FROM r) * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM k
"""


def product_revenue_classes(spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products ranked by revenue, in class A until ``a_percent`` of all revenue is reached, then B until ``b_percent``, then C.

    Ranks and running sums are taken over parts of the ranking, so no task holds all products."""
    amounts = purchases(spark, data_dir).select("product_id", parse_money(F.col("amount")).alias("amount"))
    revenue = amounts.groupBy("product_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
    ranked = cut_lineage(global_row_number(cut_lineage(revenue), [F.desc("revenue"), F.asc("product_id")], out="revenue_rank"))
    total = ranked.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)")).first()[0]
    running = running_values(ranked, [], "revenue_rank", bucket(F.col("revenue_rank"), 100_000), {"running": ("sum", "revenue")})
    before = (F.col("running") - F.col("revenue")).cast("decimal(30,2)") * 100
    below = lambda percent: before < F.lit(total * percent)
    return running.select(
        "product_id", "revenue", "revenue_rank", F.col("running").cast("decimal(28,2)").alias("running_revenue"),
        F.when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C").alias("revenue_class"),
    )


PURCHASES_QUALITY_GATE_SQL = f"""
SELECT transaction_id, failed_rules FROM (
  SELECT p.transaction_id, list_filter([
    CASE WHEN b.amount_value IS NULL THEN 'no_amount' END,
    CASE WHEN p.description IS NULL OR regexp_full_match(p.description, '[ \\t\\r\\n]*') THEN 'no_description' END,
    CASE WHEN p.user_id NOT IN (SELECT id FROM shoppers) THEN 'unknown_buyer' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM purchases p JOIN ({PURCHASE_AMOUNT_BANDS_SQL}) b USING (transaction_id)
) WHERE len(failed_rules) > 0
"""

PURCHASE_RULES = ["no_amount", "no_description", "unknown_buyer"]


def gate_purchases(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Check every purchase and write ``accepted`` (rows as received),
    ``quarantine`` (with ``failed_rules``) and ``report`` (failures per rule,
    0 included) under ``out_dir``."""
    buyers = shoppers(spark, data_dir).select(F.col("id").alias("_buyer")).distinct()
    rows = purchases(spark, data_dir)
    fails = {
        "no_amount": parse_money(F.col("amount")).isNull(),
        "no_description": F.coalesce(F.col("description").rlike(r"^[ \t\r\n]*\z"), F.lit(True)),
        "unknown_buyer": F.col("_buyer").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(fails[rule], rule) for rule in PURCHASE_RULES]))
    checked = cut_lineage(rows.join(buyers, rows["user_id"] == buyers["_buyer"], "left").select(*rows.columns, failed.alias("failed_rules")))
    checked.where(F.size("failed_rules") == 0).drop("failed_rules").write.parquet(f"{out_dir}/accepted")
    checked.where(F.size("failed_rules") > 0).write.parquet(f"{out_dir}/quarantine")
    failures = checked.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(F.count("*").alias("n"))
    rules = from_local(spark, [(rule,) for rule in PURCHASE_RULES], "rule string")
    join_right(failures, rules, "rule").select("rule", F.coalesce("n", F.lit(0)).alias("n_failed")).write.parquet(f"{out_dir}/report")


def purchases_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchases that fail a rule, with the rules they fail; the others go to the accepted table."""
    out_dir = out_dir or work_path(spark, "purchases_gate")
    gate_purchases(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/quarantine").select("transaction_id", "failed_rules")
