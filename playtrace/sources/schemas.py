"""Declared schemas of the input tables. The logs originate as CSV, so most columns are strings."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOG_FIELDS = (
    "seq",
    "time",
    "logid",
    "actor_account_id",
    "actor_code",
    "log_detail_code",
    "entity_code",
    "target_code",
    "link_id",
    "memo",
)
LABEL_FIELDS = ("actor_account_id", "churn_yn", "survival_time")


def text_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


LOG_SCHEMA = text_schema(*LOG_FIELDS, "source_file").add("received_at", TimestampType())
LABELS_SCHEMA = text_schema(*LABEL_FIELDS)
REVISIONS_SCHEMA = (
    text_schema(*LABEL_FIELDS)
    .add("revision_id", LongType())
    .add("withdrawn", BooleanType())
    .add("revised_at", TimestampType())
)
CONSOLIDATED_SCHEMA = (
    text_schema(
        "seq",
        "entity_code",
        "target_code",
        "log_detail_code",
        "time",
        "actor_account_id",
    )
    .add("logname_en", StringType())
    .add("log_detail_name", StringType())
    .add("code", IntegerType())
    .add("code_description", StringType())
)

TABLE_SCHEMAS = {
    "action_log": LOG_SCHEMA,
    "log_redelivery": LOG_SCHEMA,
    "action_dictionary": text_schema("logid", "logname_en", "log_detail_code"),
    "code_dictionary": (
        text_schema("category")
        .add("code", IntegerType())
        .add("code_description", StringType())
    ),
    "churn_labels": LABELS_SCHEMA,
    "label_revisions": REVISIONS_SCHEMA,
    "log_files": text_schema("file_name").add("content", BinaryType()),
    "delivery_archives": text_schema("archive_name").add("content", BinaryType()),
    "dictionary_files": text_schema("file_name").add("content", BinaryType()),
    "game_patches": (
        StructType()
        .add("patch_id", LongType())
        .add("released_at", TimestampType())
        .add("changed_actions", ArrayType(StringType()))
    ),
}
