"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscore.llm.tables import stored


def sample_per_class(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for up to ``max_per_class`` documents per class.

    Sampling uses a hash of the id, so it is deterministic across runs. Rows with a null id or any
    other label value are ignored, as are documents with conflicting labels.
    """
    raw_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    label_sets = (
        raw_labels.where("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.collect_set("label").alias("all"))
    )
    unambiguous = label_sets.where(F.size("all") == 1).select(
        "doc_id", F.col("all")[0].alias("label")
    )
    eligible = unambiguous.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    negative, positive = (
        eligible.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    return F.broadcast(stored(negative.unionByName(positive), "labelled-sample"))
