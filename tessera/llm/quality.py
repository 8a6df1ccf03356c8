"""Quality rules for texts, as one short-circuit cascade of column expressions."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"

#: Rows on which the rules' cost and rejections are estimated.
SAMPLE_ROWS = 2_000

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_statistics(documents: DataFrame, text_column: str) -> DataFrame:
    """Add the STATISTICS, and ``_text`` and ``_lines`` for the rules.

    Each step holds what the next one uses more than once. The last one generates its
    row, as filters don't move below a generator: they would repeat all steps there.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.ltrim(line, F.lit(_WHITE)) != "")
    steps = [
        {"_text": text},
        {"_words": F.filter(F.split(F.translate("_text", _WHITE, " " * len(_WHITE)), " "), lambda word: word != ""),
         "_lines": lines},
        {"_keys": F.transform("_words", lambda word: F.xxhash64(word))},
        {"_runs": F.sort_array(F.transform(F.slice("_keys", F.lit(1), F.greatest(F.size("_keys") - 2, F.lit(0))), lambda key, i: F.struct(
            F.xxhash64(key, F.get("_keys", i + 1), F.get("_keys", i + 2)).alias("key"), i.alias("at"))))},
        {"_repeated": F.sort_array(F.transform(F.filter("_runs", lambda run, i: (
            run["key"].eqNullSafe(F.get("_runs", i + 1)["key"]) | run["key"].eqNullSafe(F.get("_runs", i - 1)["key"]))),
            lambda run: run["at"]))},
    ]
    made = documents
    for step in steps:
        made = made.withColumns(step)
    covered = F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3))))
    statistics = F.struct(
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(_without(F.col("_text"), _WHITE)).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(_without(F.col("_text"), _SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_repeat_words"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in STATISTICS]
    return made.select(*kept, "_text", F.size("_lines").alias("_lines"), F.inline(F.array(statistics)))


def rules() -> dict[str, Column]:
    """What rejects a text that passed the base rules, over its statistics and ``_text``."""
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "word_length": (F.col("word_chars") < 3 * F.col("n_words")) | (F.col("word_chars") > 12 * F.col("n_words")),
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("_lines"),
        "capitals": 3 * F.regexp_count("_text", F.lit(r"\p{Lu}")) > F.col("word_chars"),
        "exclamations": F.regexp_count("_text", F.lit("!!")) * 10 > F.col("n_words"),
    }


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _seconds(df: DataFrame) -> float:
    began = time.perf_counter()
    df.collect()
    return time.perf_counter() - began


def cascade_order(documents: DataFrame, text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules, most rejections per second of work first.

    Both are measured on about ``sample_rows`` random rows, those that pass the base rules.
    The order changes how long texts take to be judged, never the verdicts.
    """
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = text_statistics(documents.select(text_column).sample(share, seed=1), text_column)
    sample = stored(sample.where(~base_failed()), "rule-sample")
    idle = _seconds(sample.agg(F.count("*")))
    gain = {}
    for name, rejects in rules().items():
        counted = sample.agg(F.count_if(rejects))
        rejected = counted.first()[0]
        gain[name] = rejected / max(_seconds(counted) - idle, 0.001)
    return sorted(gain, key=gain.get, reverse=True)


def judge(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each text's STATISTICS, base_failed and kept; input columns of those names are replaced.

    Words end at ASCII white space. n_words counts them, word_chars their code points,
    n_symbols the characters of ``#*$%&|<>``, n_dup_lines the lines with a word that equal
    an earlier one, n_repeat_words the words in three-word runs that the text has twice or
    more. kept is false for texts that fail the base rules or any of ``rules()``.

    Null and blank texts have no words and are not kept; whole texts are read, however
    long. Every row is judged by itself, so repeated rows get equal verdicts.

    The rules are one CASE expression: a text's first rejection ends its judgement. Their
    order comes from ``cascade_order``. All is done in column expressions, without a shuffle.
    """
    rejects = rules()
    first, *rest = cascade_order(documents, text_column)
    verdict = F.when(base_failed(), False).when(rejects[first], False)
    for name in rest:
        verdict = verdict.when(rejects[name], False)
    judged = text_statistics(documents, text_column).withColumns({"base_failed": base_failed(), "kept": verdict.otherwise(True)})
    return judged.drop("_text", "_lines")
