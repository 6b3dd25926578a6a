"""Naming rules for uploaded files and their outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scored files are named <file name>_<model type>_predicted.csv.
_OUTPUT_SUFFIX = "_predicted.csv"

_READABLE_LENGTH = 100
_DIGEST_LENGTH = 20


def has_csv_extension(file_name: Column) -> Column:
    return file_name.rlike(r"\.[cC][sS][vV]\z")


def output_name(file_name: Column, model_type: Column) -> Column:
    return F.concat(file_name, F.lit("_"), model_type, F.lit(_OUTPUT_SUFFIX))


def safe_folder_name(name: Column) -> Column:
    """Sanitize an untrusted name for use as a single path segment.

    The prefix is human-readable. The digest prevents collisions between names that differ only in
    case, in unsafe characters or in the truncated part.
    """
    prefix = F.right(
        F.regexp_replace(name, "[^A-Za-z0-9._-]", "_"), F.lit(_READABLE_LENGTH)
    )
    return F.concat_ws("-", prefix, F.left(F.sha2(name, 256), F.lit(_DIGEST_LENGTH)))


def decode_file_name(encoded: Column) -> Column:
    """Decode a URI-encoded file name, as reported by Spark's file sources, to its on-disk form."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
