"""Column names and schemas shared by every job."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

CODES = ("ip", "app", "device", "os", "channel")
SLOT = ("weekday", "hour")
CLUSTER_FEATURE = "kmeans_feature"
LABEL = "is_attributed"

# Saved models index their features in this order.
BASE_FEATURES = (*CODES, *SLOT)
CLUSTERED_FEATURES = (*BASE_FEATURES, CLUSTER_FEATURE)

EXAMPLE_KEY = (*BASE_FEATURES, LABEL)
CLICK_COLUMNS = (*CODES, "click_time")
LABELLED_CLICK_COLUMNS = (*CLICK_COLUMNS, LABEL)

EXAMPLE_SCHEMA = "ip bigint, app int, device int, os int, channel int, weekday int, hour int, is_attributed int"

CLICKS_SCHEMA = (
    StructType()
    .add("ip", LongType())
    .add("app", IntegerType())
    .add("device", IntegerType())
    .add("os", IntegerType())
    .add("channel", IntegerType())
    .add("click_time", TimestampNTZType())
)

TRAIN_CLICKS_SCHEMA = (
    StructType(list(CLICKS_SCHEMA))
    .add("attributed_time", TimestampNTZType())
    .add(LABEL, IntegerType())
)

SCORE_CLICKS_SCHEMA = StructType(
    [*StructType().add("click_id", LongType()), *CLICKS_SCHEMA]
)

UPLOADS_SCHEMA = (
    StructType()
    .add("upload_id", LongType())
    .add("uploaded_at", TimestampNTZType())
    .add("file_name", StringType())
    .add("model_type", StringType())
    .add("file_text", StringType())
)

# One row per tree node. Leaves have feature_no -1. A split sends a row left if its feature value
# is <= threshold or, when the left_categories bitmask is non-zero, if its category's bit is set.
TREE_NODES_SCHEMA = (
    StructType()
    .add("tree_no", IntegerType())
    .add("tree_weight", DoubleType())
    .add("node_no", IntegerType())
    .add("feature_no", IntegerType())
    .add("threshold", DoubleType())
    .add("left_categories", LongType())
    .add("left_no", IntegerType())
    .add("right_no", IntegerType())
    .add("leaf_value", DoubleType())
)


def feature_names(clustering: bool) -> tuple[str, ...]:
    """Return the classifier's feature columns, with or without the cluster feature."""
    return CLUSTERED_FEATURES if clustering else BASE_FEATURES


def required_columns(labelled: bool) -> tuple[str, ...]:
    """Return the click columns required for training (``labelled``) or for scoring."""
    return LABELLED_CLICK_COLUMNS if labelled else CLICK_COLUMNS
