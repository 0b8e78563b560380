"""Word totals and a word index over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import word_tokens
from eventide.operators.aggregates import word_total
from eventide.session import configure, read_table


def text_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total words over all lines of the landed text files (one row per line),
    splitting on anything but ASCII letters and apostrophes."""
    configure(spark)
    return word_total(read_table(spark, data_dir, "text_lines"), "line", "words")


TEXT_WORD_TOTAL_SQL = """
SELECT coalesce(sum(len(list_filter(regexp_split_to_array(line, '[^a-zA-Z'']+'), lambda w: w <> ''))), 0)::BIGINT AS words
FROM text_lines
"""


def text_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word and file, the word's occurrences, and the number of files that hold it.

    The file numbers come from a second aggregation joined by word: a word that is in
    every file never has all its rows in one task.
    """
    configure(spark)
    words = read_table(spark, data_dir, "text_lines").select("path", F.explode(word_tokens("line")).alias("word"))
    per_file = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    files = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return per_file.join(files, "word").select("word", "path", "n", "files")


TEXT_WORD_INDEX_SQL = """
WITH w AS (SELECT path, unnest(regexp_split_to_array(line, '[^a-zA-Z'']+')) AS word FROM text_lines),
n AS (SELECT word, path, count(*) AS n FROM w WHERE word <> '' GROUP BY ALL)
SELECT word, path, n, count(*) OVER (PARTITION BY word) AS files FROM n
"""
