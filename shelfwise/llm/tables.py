"""Reading text tables, storing intermediate results and splitting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.storage import job_folder

# A-Z become a-z; every ASCII character but digits and letters becomes a blank.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)


def documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared state folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its own tasks, and the result is computed once.
    """
    path = job_folder(df.sparkSession, f"text/{name}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters and digits; other ASCII characters separate."""
    return text.translate(_WORD_BYTES).split() if text else []
