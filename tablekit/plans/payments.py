"""Jobs over payment CSV files dropped into a folder.

``payment_files`` holds the landed lines as records (file_name, modified_ts,
line_no, line); each line is ``sender,receiver,amount`` without a header.
Lines with the wrong number of fields (counted outside double quotes) or a
non-numeric amount are corrupt: they are kept, with their raw text, never
dropped. Empty lines carry no payment and give no row.

The same cleaning also runs on a real landing folder of CSV files through
:func:`run_payment_folder_stream`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import parse_csv_line, split_outside_quotes
from tablekit.operators.cleaning import title_case
from tablekit.session import work_path
from tablekit.sources.files import NULL_TOKEN, csv_read
from tablekit.sources.tables import load_table
from tablekit.streaming.sinks import fan_out, files, foreach_batch
from tablekit.streaming.sources import stream_file_source, table_stream

PAYMENT_FIELDS = ["sender", "receiver", "amount"]

# A decimal number, with an exponent or without; Spark's casts also take "12d" and "NaN".
AMOUNT_PATTERN = r"^\s*[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\s*$"

# CSV layout of the cleaned output: a header, RFC-style doubled quotes, and
# values written exactly as they are (no trimming).
CSV_SINK_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "nullValue": NULL_TOKEN}

# The output of the cleaning stream, as written to and read from its CSV sink.
CLEAN_SCHEMA = (
    "file_name string, line_no int, sender string, receiver string, amount string, processed_at string, "
    "corrupt_record string"
)

# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests.
# ---------------------------------------------------------------------------

_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
_LINE3 = f"^{_FIELD},{_FIELD},{_FIELD}$"


def _unquote(expr: str) -> str:
    return (f"CASE WHEN {expr} LIKE '\"%\"' THEN replace({expr}[2:-2], '\"\"', '\"') ELSE {expr} END")


PAYMENT_LINES_SQL = f"""
SELECT file_name, line_no, line,
       length(regexp_replace(line, '"[^"]*"', '', 'g'))
         - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n_fields,
       {_unquote(f"regexp_extract(line, '{_LINE3}', 1)")} AS sender,
       {_unquote(f"regexp_extract(line, '{_LINE3}', 2)")} AS receiver,
       {_unquote(f"regexp_extract(line, '{_LINE3}', 3)")} AS amount_text
FROM payment_files WHERE line <> ''
"""

PAYMENT_PARSED_SQL = f"""
SELECT *, n_fields = 3 AND regexp_matches(line, '{_LINE3}') AND TRY_CAST(amount_text AS DOUBLE) IS NOT NULL AS ok
FROM ({PAYMENT_LINES_SQL})
"""

PAYMENT_CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, NOT ok AS is_bad,
       CASE WHEN ok THEN sender END AS sender, CASE WHEN ok THEN receiver END AS receiver,
       CASE WHEN ok THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
       CASE WHEN NOT ok THEN line END AS bad_line
FROM ({PAYMENT_PARSED_SQL})
"""

PAYMENT_INGEST_LINEAGE_SQL = f"""
SELECT file_name AS source_file, line_no,
       CASE WHEN ok THEN sender END AS sender, CASE WHEN ok THEN receiver END AS receiver,
       CASE WHEN ok THEN TRY_CAST(amount_text AS DOUBLE) END AS amount,
       TIMESTAMPTZ '2026-03-10 00:00:00+00' AS ingested_at
FROM ({PAYMENT_PARSED_SQL})
"""


# ---------------------------------------------------------------------------
# Parsing and cleaning
# ---------------------------------------------------------------------------


def payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payment_files")


def parse_payment_lines(lines: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Non-empty lines parsed as ``sender,receiver,amount``; ``ok`` is false
    when the quote-aware field count is not 3 or the amount is not a number.
    Fields of bad lines are null; ``amount`` is a double, ``amount_text`` the
    field as read."""
    p = lines.filter(F.col("line") != "").select(*keep, "line", parse_csv_line(F.col("line"), PAYMENT_FIELDS).alias("p"))
    number = F.coalesce(F.col("p.amount").rlike(AMOUNT_PATTERN) & (F.abs(F.col("p.amount").try_cast("double")) < float("inf")), F.lit(False))
    ok = (F.col("p.n_fields") == 3) & number
    return p.select(
        *keep, "line", ok.alias("ok"),
        F.when(ok, F.col("p.sender")).alias("sender"),
        F.when(ok, F.col("p.receiver")).alias("receiver"),
        F.when(ok, F.col("p.amount").try_cast("double")).alias("amount"),
        F.when(ok, F.col("p.amount")).alias("amount_text"),
    )


def format_amount(amount_text) -> F.Column:
    """Money text rounded half up to 2 places (as a decimal, so 1.005 gives
    1.01) with thousands commas and exactly two decimals. Numbers too large
    for that many decimals are read with fewer, or as doubles."""
    exact = [F.format_number(F.round(amount_text.try_cast(f"decimal(38,{scale})"), 2), 2) for scale in (18, 3)]
    return F.coalesce(*exact, F.format_number(amount_text.try_cast("double"), 2))


def clean_transactions(parsed: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Tidy parsed payments: names trimmed and title-cased, amount formatted,
    a processing-time stamp, and the raw text of corrupt lines."""
    return parsed.select(
        *keep,
        title_case(F.trim("sender")).alias("sender"),
        title_case(F.trim("receiver")).alias("receiver"),
        format_amount(F.col("amount_text")).alias("amount"),
        F.date_format(F.current_timestamp(), "HH:mm:ss MM-dd").alias("processed_at"),
        F.when(~F.col("ok"), F.col("line")).alias("corrupt_record"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def payment_split_outside_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line split on commas outside double quotes (quotes kept)."""
    p = payment_files(spark, data_dir)
    fields = split_outside_quotes(F.col("line"))
    return p.select("file_name", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields"))


def payment_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows and malformed lines from one read, written to separate
    outputs (one pass, partitioned by the flag) and read back together."""
    parsed = parse_payment_lines(payment_files(spark, data_dir))
    out = parsed.select(
        "file_name", "line_no", (~F.col("ok")).alias("is_bad"), "sender", "receiver", "amount",
        F.when(~F.col("ok"), F.col("line")).alias("bad_line"),
    )
    path = work_path(spark, "payment_csv_quarantine")
    out.write.mode("errorifexists").partitionBy("is_bad").parquet(path)
    back = spark.read.schema(out.schema).parquet(path)
    return back.select(
        "file_name", "line_no", F.col("is_bad").cast("boolean").alias("is_bad"), "sender", "receiver", "amount",
        "bad_line",
    )


def payment_ingest_lineage(spark: SparkSession, data_dir: str,
                           ingested_at: dt.datetime = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Every line parsed without tidying, stamped with its source file and a given load time."""
    parsed = parse_payment_lines(payment_files(spark, data_dir))
    return parsed.select(
        F.col("file_name").alias("source_file"), "line_no", "sender", "receiver", "amount",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
    )


def run_payment_stream(lines: DataFrame, out_root: str, trigger=None) -> str:
    """Clean a stream of payment lines and append them to a CSV folder (the
    file sink's log makes each batch land exactly once; the checkpoint lets a
    restart skip files already processed). Returns the output folder."""
    cleaned = clean_transactions(parse_payment_lines(lines))
    out = f"{out_root}/clean"
    fan_out(cleaned, {"payments_clean": files(out, "csv", **CSV_SINK_OPTIONS)}, f"{out_root}/checkpoints", "append",
            trigger)
    return out


def number_file_lines(batch: DataFrame) -> DataFrame:
    """Give lines read from whole files their 1-based line number per file.

    Lines of one file arrive in order within each split; ordering by the
    split's start offset, then the read position, restores file order. Used
    on static micro-batches, which always hold whole files."""
    w = Window.partitionBy("file_name").orderBy("_block", "_pos")
    return batch.select("file_name", F.row_number().over(w).cast("int").alias("line_no"), "line")


def run_payment_folder_stream(spark: SparkSession, landing: str, out_root: str, max_files_per_trigger: int = 1,
                              trigger=None) -> str:
    """Clean payment CSV files as they land in ``landing``: oldest file first,
    at most ``max_files_per_trigger`` files per micro-batch, each line keyed
    by its file name and line number, appended to a CSV folder. A replayed
    batch replaces its own output (``batch_id`` partition). Returns the
    output folder."""
    raw = stream_file_source(spark, landing, "text", max_files_per_trigger=max_files_per_trigger)
    lines = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    out = f"{out_root}/clean"

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is a static scan of whole new files: the id below follows read order.
        positioned = batch.withColumn("_pos", F.monotonically_increasing_id())
        cleaned = clean_transactions(parse_payment_lines(number_file_lines(positioned)))
        (
            cleaned.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**CSV_SINK_OPTIONS)
            .partitionBy("batch_id")
            .csv(out)
        )

    fan_out(lines, {"payments_folder": foreach_batch(clean_batch)}, f"{out_root}/checkpoints", "append", trigger)
    return out


def payment_stream_clean(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the landed payment lines, oldest file first and a bounded number
    of files in each micro-batch, tidy them and append to a CSV folder;
    returns the folder read back."""
    root = work_path(spark, "payment_stream_clean")
    out = run_payment_stream(table_stream(spark, data_dir, "payment_files", max_files_per_trigger=max_files_per_trigger), root)
    return csv_read(spark, out, CLEAN_SCHEMA, header=True, null_value=NULL_TOKEN, escape='"')
