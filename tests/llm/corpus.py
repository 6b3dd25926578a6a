"""Small test corpora and pure-Python reference helpers for checking results."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.sources.literals import create_small_dataframe

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "row row_no block_no key id size count copies line lines holder label score node rest identity"
    " draw repeat_no extra_2 dropped"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "ONE"),
    (905, "Émile naïve İstanbul ß 漢字 😀 x\x00y   z\x85"),
    (906, "this very row\nis there twice over"),
    (906, "this very row\nis there twice over"),
    (907, "one id for a first text"),
    (907, "and the same id for another"),
    (None, "a row that has no id at all"),
    (-(2**63), "the least id that there is"),
]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        partitions
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    special_char_cols = {"a.b `c`": F.create_map(F.lit("k"), F.lit(1))}
    return docs.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES} | special_char_cols
    )


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` synthetic words of one to four syllables each."""
    syllables = "ka lo mi ne su ta ri vo en ar é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bag(rows: DataFrame) -> Counter:
    return Counter(map(tuple, rows.collect()))


def null_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().sparkPlan().toString()
        )
    )
