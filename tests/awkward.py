"""Small random tables covering ties, boundary values, nulls, duplicates and malformed JSON.

All data is synthetic, including the deliberately corrupted payloads and replies.
Rows are skewed toward one user. Timestamps cross midnight UTC and fall in the daylight saving gap
of the test session's time zone.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from typing import Any

from senseweave import schemas
from tests.building import Record, timestamp_at, context_id, iso_timestamp_at

START_SECONDS = int((datetime(2025, 3, 8, 23, 30) - timestamp_at(0)).total_seconds())

USERS = ["hot"] * 4 + ["ann", "Zoë"]
PLACES = ["home", "home", "Home", "office", "office", "cafe", " cafe", "", None]
ZONES = ["private", "private", "work", "work", "public", "transit", "Work", "", None]
OBJECTS = [
    "cup",
    "Cup",
    "water bottle",
    "water",
    "bottle",
    "keys",
    "BAG",
    "door",
    "laptop",
]
OBJECTS += ["child", "road", "knife", "cupboard", "bare", "wire", "🚪", "", None]
KEYWORDS = [
    "budget",
    "Budget",
    "deadline",
    "plan",
    "été",
    "zebra",
    "door",
    " water",
    "",
    None,
]
SCENES = [
    "A laptop by a whiteboard.",
    "A CHILD near the road",
    "bare-wire",
    "Smoke and flame",
]
SCENES += ["Un café", "un cafe", 'A "quoted"\nline', "", None]
TRANSCRIPTS = [
    "Where are my keys?",
    "what  time is it",
    "The agenda, then the deadline.",
    "firewall",
]
TRANSCRIPTS += [
    "A crash, then crying",
    "a thud",
    "crying",
    "Fire!",
    schemas.NO_AUDIO_CONTEXT,
    "",
    None,
]
CONFIDENCES = [0.0, 0.2, 0.4, 0.5, 0.9, 0.9, 1.0, 1.5, -0.1, None]
MALFORMED_TIMESTAMPS = [
    "2025-02-30T00:00:00",
    "2025-03-09 00:00:00",
    "2025-03-09T00:00:00Z",
    "2025-3-9T0:0:0",
]
MALFORMED_TIMESTAMPS += [
    "2025-03-09T00:00:00\n",
    "2025-03-09T24:00:00",
    "1969-12-31T23:59:59",
    "",
    None,
]
EDGE_CASE_COORDINATES = [(0, 0), (91, 0), (None, 1), (float("nan"), 1), (90, 180)]
WRONG_TYPE_VALUES = [None, True, 7, "0.5", "NaN", {"a": 1}]

CUE_TERMS = [
    ("audio", "question", 1, "where are"),
    ("audio", "question", 2, "What time"),
    ("audio", "meeting", 3, "agenda"),
    ("audio", "meeting", 3, "agenda"),
    ("audio", "meeting", 4, "deadline"),
    ("audio", "time", 3, "deadline"),
    ("audio", "ambient", 6, "?!"),
    ("vision", "meeting", 2, "laptop"),
    ("vision", "activity", 4, "water bottle"),
    ("vision", "activity", 4, "cup"),
    ("vision", "environment", 6, "CAFÉ"),
    ("vision", "question", 1, "door"),
    ("smell", "meeting", 1, "cup"),
]
HAZARD_RULES = [
    ("audio", "distress", ["crying"], "MEDIUM", False),
    ("audio", "impact", ["thud"], "LOW", False),
    ("audio", "impact", ["crash"], "MEDIUM", False),
    ("audio", "impact", ["crash", "crying"], "HIGH", True),
    ("audio", "fire", ["fire", "fire"], "HIGH", True),
    ("audio", "water", [], "HIGH", True),
    ("audio", "animal", ["crying", None], "HIGH", True),
    ("audio", "neglect", ["crying", "..."], "HIGH", True),
    ("audio", "traffic", ["crying"], "high", True),
    ("vision", "fire", ["flame"], "CRITICAL", False),
    ("vision", "fire", ["smoke"], "LOW", False),
    ("vision", "impact", ["knife"], "LOW", False),
    ("vision", "traffic", ["child", "road"], "HIGH", True),
    ("vision", "electrical", ["bare wire"], "HIGH", False),
    ("smell", "fire", ["smoke"], "HIGH", True),
]


class EdgeCaseTableGenerator:
    """Generates all input tables from a single random seed."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def all(self) -> dict[str, list[Record]]:
        files = self._media_files()
        situations = self._situations()
        rule_fields = ("modality", "hazard", "terms", "urgency", "escalate")
        return {
            "topic_messages": self._messages(),
            "context_updates": self._with_copies(self._updates()),
            "gps_fixes": self._with_copies(self._fixes()),
            "media_files": files,
            "media_replies": self._with_copies(self._media_replies(files)),
            "situations": self._with_copies(situations),
            "decision_replies": self._with_copies(self._decision_replies(situations)),
            "calendar_entries": self._calendar(),
            "cue_terms": [
                dict(
                    zip(("modality", "cue", "cue_rank", "term"), term), term_id=term_id
                )
                for term_id, term in enumerate(CUE_TERMS)
            ],
            "hazard_rules": [
                dict(
                    zip(rule_fields, rule),
                    rule_id=rule_id,
                    recommended_action=f"Act {rule_id}.",
                )
                for rule_id, rule in enumerate(HAZARD_RULES)
            ],
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, items: list[Any], max_count: int) -> list[Any]:
        return self._random.choices(items, k=self._random.randint(0, max_count))

    def _ids(self, count: int) -> list[int]:
        return self._random.sample(range(-50, 10 * count), count)

    def _clock(self, count: int, steps: list[float]) -> list[float]:
        """Return non-decreasing offsets in seconds, with gaps at or near the jobs' thresholds."""
        offsets = [START_SECONDS]
        while len(offsets) < count:
            offsets.append(offsets[-1] + self._pick(steps))
        return offsets

    def _with_copies(self, rows: list[Record]) -> list[Record]:
        rows = rows + self._random.choices(rows, k=len(rows) // 8)
        return self._random.sample(rows, len(rows))

    def _section(self, name: str, seconds: int) -> Record:
        timestamp = iso_timestamp_at(seconds)
        confidence = self._pick(CONFIDENCES)
        ref = self._pick(["a", "b", None])
        values = {
            "vision": (
                timestamp,
                self._some(OBJECTS, 4),
                self._pick(SCENES),
                confidence,
                ref,
            ),
            "audio": (
                timestamp,
                self._pick(TRANSCRIPTS),
                self._some(KEYWORDS, 3),
                confidence,
                ref,
            ),
            "location": (
                timestamp,
                confidence,
                200.0,
                self._pick(PLACES),
                self._pick(ZONES),
            ),
        }
        modality = next(m for m in schemas.MODALITIES if m.name == name)
        return dict(zip(modality.fields, values[name]))

    def _messages(self) -> list[Record]:
        rows = []
        offline_modality = None
        for seconds in self._clock(420, [0, 1, 14] + [15] * 20 + [30, 31, 300, 301]):
            if self._chance(0.1):
                offline_modality = self._pick([*schemas.MODALITIES, None])
            for modality in schemas.MODALITIES:
                if modality is not offline_modality and self._chance(0.8):
                    user_id = "hot" if self._chance(0.8) else self._pick(USERS)
                    delay = self._pick([0] * 8 + [44, 45, 3000])
                    row = {
                        "topic": (
                            modality.topic if self._chance(0.98) else "Video_stream"
                        ),
                        "user_id": user_id,
                        "arrived_at": timestamp_at(
                            START_SECONDS
                            + 20 * (seconds + delay - START_SECONDS)
                            + 0.25
                        ),
                        "payload": self._payload(modality, seconds),
                    }
                    rows += [row] * self._pick([1, 1, 1, 1, 2])
        rows.sort(key=lambda row: row["arrived_at"])
        return [{**row, "message_id": 3 * index} for index, row in enumerate(rows)]

    def _payload(self, modality: schemas.Modality, seconds: int) -> str | None:
        event = {"source": modality.source, **self._section(modality.name, seconds)}
        non_string_fields = [
            name for name, dtype in modality.fields.items() if dtype != "STRING"
        ]
        if self._chance(0.15):
            event[self._pick(non_string_fields)] = self._pick(WRONG_TYPE_VALUES)
        if self._chance(0.05):
            event["timestamp"] = self._pick(
                [*MALFORMED_TIMESTAMPS, 17, "1970-01-01T00:00:00"]
            )
        if self._chance(0.1):
            name = self._pick(list(event))
            event[name.title()] = event.pop(name)
        text = json.dumps(event, ensure_ascii=self._chance(0.5))
        malformed = [
            None,
            "",
            "17",
            f"[{text}]",
            text[:-9],
            text[:-1] + ', "objects": [cup]}',
        ]
        return self._pick(malformed) if self._chance(0.04) else text

    def _updates(self) -> list[Record]:
        rows = []
        steps = [1, 14] + [15] * 12 + [30, 31, 60, 61, 120, 121, 300, 301] + [900, 3600]
        for seconds in self._clock(500, steps):
            for user_id in {self._pick(USERS), "hot"}:
                rows += [(user_id, seconds)] * (1 + seconds % 2)
        rows.sort()
        return [
            self._update(update_id, *row)
            for update_id, row in zip(self._ids(len(rows)), rows)
        ]

    def _update(self, update_id: int, user_id: str, seconds: int) -> Record:
        empty_sections = {
            "vision": {"objects": []},
            "audio": {"keywords": None},
            "location": {},
        }
        sections = {
            name: self._section(name, seconds) if self._chance(0.7) else empty
            for name, empty in empty_sections.items()
        }
        ctx_id = context_id(seconds)
        if self._chance(0.03):
            ctx_id = self._pick(
                [None, ctx_id[:-1], ctx_id.upper(), ctx_id + "\n", "ctx_00174099999x"]
            )
        metadata = {
            "update_id": update_id,
            "context_id": ctx_id,
            "created_at": iso_timestamp_at(update_id),
        }
        return {"user_id": user_id, **metadata, **sections}

    def _fixes(self) -> list[Record]:
        rows = []
        steps = [0, 0.5, 60, 120, 300, 300, 300, 600] * 3 + [900, 1800, 1800.5, 7200]
        for user_id, count in (("hot", 420), ("ann", 140), ("Zoë", 40)):
            lat_offset, place, zone = 0.0, "home", "private"
            for seconds in self._clock(count, steps):
                if self._chance(0.2):
                    place = self._pick(PLACES)
                    zone = self._pick(ZONES)
                lat_offset += self._pick(
                    [0] * 60 + [0.0002] * 14 + [-0.0002] * 5 + [0.3]
                )
                position = (lat_offset - 0.0011, self._pick([-0.0001, 0.0001]))
                if self._chance(0.05):
                    position = self._pick(EDGE_CASE_COORDINATES)
                rows.append(
                    {
                        "user_id": user_id,
                        "captured_at": (
                            timestamp_at(seconds) if self._chance(0.98) else None
                        ),
                        **dict(zip(("latitude", "longitude"), position)),
                        "place_label": place,
                        "zone_type": zone if self._chance(0.9) else None,
                    }
                )
        rows[0]["captured_at"] = datetime(1969, 12, 31, 23, 59, 20, 500)
        return [
            {**row, "fix_id": fix_id} for fix_id, row in zip(self._ids(len(rows)), rows)
        ]

    def _calendar(self) -> list[Record]:
        rows = []
        for entry_id in self._ids(160):
            start = (
                START_SECONDS
                + 300 * self._random.randrange(500)
                + self._pick([0, 0, 0, 0.5])
            )
            end = start + self._pick([-300, 0, 300, 600, 1800, 1800, 3600])
            rows.append(
                {
                    "entry_id": entry_id,
                    "user_id": self._pick(USERS),
                    "calendar_event": self._pick(["meeting", "workout", None]),
                    "starts_at": timestamp_at(start) if self._chance(0.95) else None,
                    "ends_at": timestamp_at(end) if self._chance(0.95) else None,
                    "place_label": self._pick(PLACES),
                    "urgency": self._pick(["low", "high", None]),
                }
            )
        return rows

    def _media_files(self) -> list[Record]:
        valid_paths = {
            "vision": [
                "a.jpg",
                "B.JPEG",
                "é é.Png",
                ".hidden.webp",
                "..jpg",
                "🚪.jpg",
                "ｚ.jpg",
            ],
            "audio": ["a.mp3", "b.tar.WAV", "c.m4a", "_d.flac", "e.Ogg"],
        }
        invalid_paths = [
            ".jpg",
            ".wav",
            "a.",
            "a",
            "sub/a.jpg",
            "v1.2/a",
            "sub/.ogg",
            "a.gif",
            "a.jpg\n",
        ]
        rows = []
        for file_id, seconds in zip(
            self._ids(260), self._clock(260, [0, 0.5, 14.5, 15, 300, 900])
        ):
            modality = self._pick(list(valid_paths))
            rows.append(
                {
                    "file_id": file_id,
                    "user_id": self._pick(USERS),
                    "modality": modality if self._chance(0.97) else "Vision",
                    "file_path": self._pick(
                        valid_paths[modality] if self._chance(0.85) else invalid_paths
                    ),
                    "modified_at": timestamp_at(seconds),
                    "content": self._pick(
                        [None, b"", *[b"same", self._random.randbytes(200)] * 6]
                    ),
                }
            )
        return rows

    def _situations(self) -> list[Record]:
        def make_scored_field(field: str, values: list[str | None]) -> Record | None:
            record = {field: self._pick(values), "confidence": self._pick(CONFIDENCES)}
            return record if self._chance(0.95) else None

        rows = []
        steps = [0, 0, 1, 30, 60, 60, 120, 120, 300, 599, 600, 601]
        for situation_id, seconds in zip(self._ids(400), self._clock(400, steps)):
            presence_values = ["true", "True", "false", "FALSE", "unknown", None]
            state = {
                "state": {
                    "location": make_scored_field("value", PLACES),
                    "activity": make_scored_field(
                        "value", ["walking", "walking", "Walking", "eating", None]
                    ),
                },
                "objects": {
                    item: make_scored_field("present", presence_values)
                    for item in self._some(["keys", "Keys", "bag", "badge"], 3)
                },
                "intent": make_scored_field("type", ["leaving_home", "staying"]),
                "constraints": {"time_to_event_min": self._pick([-5, 5, 20, None])},
                "signals": {
                    "video_summary": self._pick(SCENES),
                    "location": "elsewhere",
                },
            }
            if self._chance(0.1):
                state[self._pick(list(state))] = None
            if rows and self._chance(0.3):
                state = self._pick(rows[:5])
            end = (
                iso_timestamp_at(seconds)
                if self._chance(0.95)
                else self._pick(MALFORMED_TIMESTAMPS)
            )
            metadata = {
                "situation_id": situation_id,
                "user_id": self._pick(USERS),
                "timestamp_end": end,
            }
            rows.append({**state, **metadata})
        return rows

    def _media_replies(self, files: list[Record]) -> list[Record]:
        rows = []
        for file in files:
            confidence = self._pick(
                [0, 0.25, 0.5, 0.75, 1] * 3 + [1.7, -2, " 0.5", "1e-1", "1f"]
            )
            items = self._some([*OBJECTS, " cup\n", " ", 7, 2.5, True], 8)
            pad = self._pick(["　{}\t", "{}"]).format
            hazard = {
                "urgency": self._pick([*schemas.URGENCIES, "high"]),
                "hazard": "fire",
            }
            bodies = {
                "describe": {
                    "objects": items,
                    "scene_description": pad(self._pick(SCENES)),
                },
                "summarize": {
                    "keywords": items,
                    "transcript": pad(self._pick(TRANSCRIPTS)),
                },
                "safety": {
                    "alert": self._chance(0.5),
                    "status": "Calm",
                    "evidence": "é",
                    **hazard,
                },
            }
            bodies["safety"]["recommended_action"] = "Look."
            for task in [*bodies, "transcribe"]:
                for _ in range(self._pick([0] + [1] * 6 + [2, 3])):
                    if task in bodies:
                        body = self._body({**bodies[task], "confidence": confidence})
                    else:
                        body = pad(self._pick(TRANSCRIPTS))
                    rows.append(
                        {"file_id": file["file_id"], "task": task, "body": body}
                    )
        return self._as_calls(rows)

    def _decision_replies(self, situations: list[Record]) -> list[Record]:
        rows = []
        for situation_id in [-999, *(row["situation_id"] for row in situations)]:
            for _ in range(self._pick([0] + [1] * 8 + [2])):
                decision = {
                    "should_act": self._chance(0.9),
                    "decision": self._pick(
                        [*schemas.DECISIONS, *["notify"] * 12, "Notify"]
                    ),
                    "action_type": self._pick(
                        [*schemas.ACTION_TYPES, *["none"] * 9, "call"]
                    ),
                    "priority": self._pick([*schemas.PRIORITIES * 9, "urgent"]),
                    "confidence": self._pick([0, 0.3, 0.85, 1] * 9 + [1.01]),
                    "reason": " Why not. ",
                    "message": "Prêt? 🚪",
                }
                rows.append(
                    {"situation_id": situation_id, "body": self._body(decision)}
                )
        return self._as_calls(rows)

    def _body(self, reply: Record) -> str:
        field = self._pick(list(reply))
        if self._chance(0.1):
            reply = {**reply, field: self._pick(WRONG_TYPE_VALUES), "extra": 1}
        elif self._chance(0.05):
            reply = {key: value for key, value in reply.items() if key != field}
        text = json.dumps(reply, ensure_ascii=self._chance(0.5))
        edge_cases = [
            f"```json\n{text}\n```",
            f"{text} Done!",
            f"{text},0]",
            f"{text}]",
            f"[{text}]",
        ]
        edge_cases += [
            text[:-1] + suffix
            for suffix in (', "n": NaN}', ', "k": 1, "k": 1}', ",}", "")
        ]
        edge_cases += [text.replace('"', "'"), "", "null", f" \n{text}\t"]
        return self._pick(edge_cases) if self._chance(0.1) else text

    def _as_calls(self, rows: list[Record]) -> list[Record]:
        return [
            {
                **row,
                "reply_id": reply_id,
                "requested_at": timestamp_at(
                    START_SECONDS + self._random.randrange(7200)
                ),
                "latency_ms": self._pick(
                    [None, 100, 100, self._random.randrange(5000)]
                ),
                "http_status": self._pick([200, 200, 429, None]),
                "body": row["body"] if self._chance(0.93) else None,
            }
            for reply_id, row in zip(self._ids(len(rows)), rows)
        ]
