"""Record schemas and the constants that define their allowed values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

BUCKET_SECONDS = 15
LATENESS_SECONDS = 30
DEFAULT_USER_ID = "user_001"

# Values allowed in a decision.
DECISIONS = ("ignore", "notify", "notify_urgent")
ACTION_TYPES = ("missing_item_alert", "late_risk_alert", "context_warning", "none")
PRIORITIES = ("low", "medium", "high")

# Items whose presence is reported to the decision model.
TRACKED_ITEMS = ("keys", "bag")

# Safety alert urgency levels, in ascending order.
URGENCIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Sentinel values meaning "nothing to report".
NO_AUDIO_CONTEXT = "No actionable audio context detected."
NO_VISUAL_CONTEXT = "No actionable visual context visible."
NO_DANGER = "No immediate danger detected"

STRING_ARRAY = "ARRAY<STRING>"


@dataclass(frozen=True)
class Modality:
    """A sensor feed, defined by its context section name, topic, source tag and event fields."""

    name: str
    topic: str
    source: str
    fields: Mapping[str, str]

    @property
    def section_schema(self) -> str:
        """The DDL schema of this modality's struct in a context."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def event_schema(self) -> str:
        """The DDL schema of this modality's JSON messages."""
        return f"source STRING, {self.section_schema}"

    def only(self, *names: str) -> Modality:
        """Return a copy with only the timestamp and named fields, which is cheaper to decode."""
        return replace(
            self, fields={name: self.fields[name] for name in ("timestamp", *names)}
        )


# Topic names, source tags and event fields are the devices' wire format.
VISION = Modality(
    name="vision",
    topic="video_stream",
    source="vlm",
    fields={
        "timestamp": "STRING",
        "objects": STRING_ARRAY,
        "scene_description": "STRING",
        "confidence": "DOUBLE",
        "media_ref": "STRING",
    },
)
AUDIO = Modality(
    name="audio",
    topic="audio_stream",
    source="speech_to_text",
    fields={
        "timestamp": "STRING",
        "transcript": "STRING",
        "keywords": STRING_ARRAY,
        "confidence": "DOUBLE",
        "audio_ref": "STRING",
    },
)
LOCATION = Modality(
    name="location",
    topic="location_stream",
    source="gps",
    fields={
        "timestamp": "STRING",
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "place_label": "STRING",
        "zone_type": "STRING",
    },
)
MODALITIES = (VISION, AUDIO, LOCATION)
TOPICS = tuple(modality.topic for modality in MODALITIES)

MESSAGE_SCHEMA = "message_id BIGINT, topic STRING, user_id STRING, arrived_at TIMESTAMP, payload STRING"
SECTIONS_SCHEMA = ", ".join(f"{m.name} STRUCT<{m.section_schema}>" for m in MODALITIES)
CONTEXT_SCHEMA = (
    f"context_id STRING, user_id STRING, created_at STRING, {SECTIONS_SCHEMA}"
)
CONTEXT_KEY = ("user_id", "context_id")
MEDIA_FILE_SCHEMA = (
    "file_id BIGINT, user_id STRING, modality STRING, file_path STRING, "
    "modified_at TIMESTAMP, content BINARY"
)
SITUATION_SCHEMA = """
    situation_id BIGINT, user_id STRING, timestamp_start STRING, timestamp_end STRING,
    state STRUCT<
        location STRUCT<value STRING, confidence DOUBLE>,
        activity STRUCT<value STRING, confidence DOUBLE>>,
    objects MAP<STRING, STRUCT<present STRING, confidence DOUBLE>>,
    intent STRUCT<type STRING, confidence DOUBLE>,
    constraints STRUCT<calendar_event STRING, time_to_event_min INT, urgency STRING>,
    signals STRUCT<video_summary STRING, audio_summary STRING, location STRING>
"""
_CALL_SCHEMA = "requested_at TIMESTAMP, latency_ms INT, http_status INT, body STRING"
_APPOINTMENT_SCHEMA = (
    "entry_id BIGINT, user_id STRING, calendar_event STRING, starts_at TIMESTAMP, "
    "ends_at TIMESTAMP, place_label STRING, urgency STRING"
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "context_updates": f"update_id BIGINT, {CONTEXT_SCHEMA}",
    "gps_fixes": (
        "fix_id BIGINT, user_id STRING, captured_at TIMESTAMP, latitude DOUBLE, "
        "longitude DOUBLE, place_label STRING, zone_type STRING"
    ),
    "media_files": MEDIA_FILE_SCHEMA,
    "media_replies": f"reply_id BIGINT, file_id BIGINT, task STRING, {_CALL_SCHEMA}",
    "situations": SITUATION_SCHEMA,
    "decision_replies": f"reply_id BIGINT, situation_id BIGINT, {_CALL_SCHEMA}",
    "window_replies": f"reply_id BIGINT, user_id STRING, timestamp_start STRING, {_CALL_SCHEMA}",
    "question_replies": f"reply_id BIGINT, user_id STRING, context_id STRING, {_CALL_SCHEMA}",
    "minutes_replies": f"reply_id BIGINT, user_id STRING, context_id STRING, {_CALL_SCHEMA}",
    "calendar_entries": _APPOINTMENT_SCHEMA,
    "upcoming_entries": _APPOINTMENT_SCHEMA,
    "cue_terms": "term_id BIGINT, modality STRING, cue STRING, cue_rank INT, term STRING",
    "hazard_rules": (
        "rule_id BIGINT, modality STRING, hazard STRING, terms ARRAY<STRING>, "
        "urgency STRING, escalate BOOLEAN, recommended_action STRING"
    ),
}
