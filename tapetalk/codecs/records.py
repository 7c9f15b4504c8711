"""Record type definitions: the single source of truth for each topic's schema."""

import json
from dataclasses import dataclass

CODES = "codes"

SPARK_TYPES = {
    "string": "string",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    CODES: "array<string>",
}
# The condition codes array is the only nullable field. Its elements are also nullable.
AVRO_CODES = [{"type": "array", "items": ["null", "string"]}, "null"]


@dataclass(frozen=True)
class RecordType:
    """A topic's record schema. ``fields`` maps wire names to types; column names are the lowercased wire names."""

    name: str
    topic: str
    key: str
    fields: dict[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to field types, in encoding order."""
        return {field.lower(): field_type for field, field_type in self.fields.items()}

    @property
    def spark_schema(self) -> str:
        """The Spark schema as a DDL string."""
        return ", ".join(
            f"{column} {SPARK_TYPES[field_type]}"
            for column, field_type in self.columns.items()
        )

    @property
    def avro_schema(self) -> str:
        """The Avro schema, for container files and for other consumers of the topic."""
        fields = [
            {"name": name, "type": AVRO_CODES if field_type == CODES else field_type}
            for name, field_type in self.fields.items()
        ]
        return json.dumps({"type": "record", "name": self.name, "fields": fields})

    @property
    def is_complete(self) -> str:
        """A SQL predicate checking that all required fields are non-null."""
        return " AND ".join(
            f"{column} IS NOT NULL"
            for column, field_type in self.columns.items()
            if field_type != CODES
        )


# Topic names, message keys and fields match the wire format. Fields are listed in encoding order.
TRADE = RecordType(
    name="trade",
    topic="stockprices",
    key="s",
    fields={"c": CODES, "p": "double", "s": "string", "t": "long", "v": "double"},
)
SUBMISSION = RecordType(
    name="submission",
    topic="redditsubmissions",
    key="id",
    fields={
        "subreddit": "string",
        "name": "string",
        "id": "string",
        "title": "string",
        "selftext": "string",
        "upvote_ratio": "float",
        "num_comments": "int",
        "score": "int",
        "created_utc": "int",
    },
)
COMMENT = RecordType(
    name="comment",
    topic="redditcomments",
    key="id",
    fields={
        "id": "string",
        "body": "string",
        "created_utc": "int",
        "subreddit": "string",
        "submissionID": "string",
        "submissionTitle": "string",
        "submissionSelfText": "string",
        "score": "int",
    },
)

RECORD_TYPES = {record.topic: record for record in (TRADE, SUBMISSION, COMMENT)}
