"""Text-line jobs: word counts in several normalisations, distinct tokens, a
blacklist guard, a recursive folder read, a row-count metric, text output and
a two-input tokenizer.

Input: ``text_lines`` (comma-separated words, one line per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.metrics import count_rows
from pulsekit.operators.tokens import quarantine_split, tokenize, word_count as count_words
from pulsekit.plans.outputs import write_side_output
from pulsekit.session import apply_conf, work_dir
from pulsekit.sinks.files import write_lines
from pulsekit.sources.files import read_lines, read_lines_recursive
from pulsekit.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, base_dir, "text_lines")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words split on commas, lower-cased and trimmed; inner empty tokens count as ''."""
    return count_words(_lines(spark, base_dir), "value", lower=True, trim=True)


# DuckDB: Java-style split (trailing empty fields dropped) of text_lines.value.
def _split_sql(expr: str, sep: str = ",") -> str:
    esc = "\\." if sep == "." else sep
    return (f"CASE WHEN length({expr}) > 0 AND length(regexp_replace({expr}, '({esc})+$', '')) = 0 THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({expr}, '({esc})+$', ''), '{sep}') END")


WORD_COUNT_SQL = rf"""
SELECT regexp_replace(lower(w), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word, count(*) AS count
FROM (SELECT unnest({_split_sql('value')}) AS w FROM text_lines) GROUP BY 1"""


def word_count_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens exactly as they appear."""
    return count_words(_lines(spark, base_dir), "value")


WORD_COUNT_RAW_SQL = f"SELECT w AS word, count(*) AS count FROM (SELECT unnest({_split_sql('value')}) AS w FROM text_lines) GROUP BY 1"


def word_count_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of lower-cased lines, untrimmed."""
    return count_words(_lines(spark, base_dir), "value", lower_line=True)


WORD_COUNT_LOWER_SQL = f"""
SELECT w AS word, count(*) AS count FROM (SELECT unnest({_split_sql('lower(value)')}) AS w FROM text_lines) GROUP BY 1"""


def distinct_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct untrimmed token once."""
    return tokenize(_lines(spark, base_dir), "value", out="token").distinct()


DISTINCT_TOKENS_SQL = f"SELECT DISTINCT unnest({_split_sql('value')}) AS token FROM text_lines"

BLACKLIST = "pk"


def blacklist_guard(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """Lines lower-cased; lines containing 'pk' (case-sensitive) go to a quarantine table.

    ``mode='fail'`` instead stops the job at the first bad line, naming it.
    """
    lines = _lines(spark, base_dir).select("line_no", "value")
    good, bad = quarantine_split(lines, F.col("value").contains(BLACKLIST), mode)
    if mode != "fail":
        write_side_output(spark, bad, "blacklist_guard", "quarantine")
    return good.select("line_no", F.lower("value").alias("value"))


BLACKLIST_GUARD_SQL = "SELECT line_no, lower(value) AS value FROM text_lines WHERE NOT contains(value, 'pk')"


def nested_text_read(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under the folder tree ``root``: path relative to it, line."""
    return read_lines_recursive(spark, root)


def text_line_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines passed through unchanged, counted in the job metric ``lines``.

    The returned frame carries the metric's ``Observation`` as ``observation``.
    """
    df, obs = count_rows(_lines(spark, base_dir).select("line_no", "value"), "lines")
    df.observation = obs
    return df


TEXT_LINE_COUNTER_SQL = "SELECT line_no, value FROM text_lines"


def word_count_text_output(spark: SparkSession, base_dir: str, folder: str | None = None,
                           files: int = 4) -> DataFrame:
    """Word counts written as ``word<TAB>count`` lines into ``files`` files; read back."""
    folder = folder or f"{work_dir(spark, 'word_count_text_output')}/out"
    counts = word_count(spark, base_dir)
    write_lines(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line")), folder, files)
    return read_lines(spark, folder).select(F.col("value").alias("line"))


WORD_COUNT_TEXT_OUTPUT_SQL = rf"""
SELECT word || chr(9) || CAST(count AS VARCHAR) AS line FROM ({WORD_COUNT_SQL})"""


def co_flat_map_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values split on ',' and login IPs split on '.', as one token stream."""
    text = tokenize(_lines(spark, base_dir), "value", ",", out="token").select(F.lit("text").alias("source"), "token")
    ips = read_table(spark, base_dir, "login_attempts").where(F.col("ip").isNotNull())
    ip = tokenize(ips, "ip", ".", out="token").select(F.lit("ip").alias("source"), "token")
    return text.unionByName(ip)


CO_FLAT_MAP_TOKENS_SQL = f"""
SELECT 'text' AS source, unnest({_split_sql('value')}) AS token FROM text_lines
UNION ALL
SELECT 'ip' AS source, unnest({_split_sql('ip', '.')}) AS token FROM login_attempts WHERE ip IS NOT NULL"""
