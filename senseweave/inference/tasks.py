"""Inference task definitions and their prompts."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from senseweave.schemas import (
    ACTION_TYPES,
    DECISIONS,
    NO_DANGER,
    NO_AUDIO_CONTEXT,
    NO_VISUAL_CONTEXT,
    PRIORITIES,
    URGENCIES,
)


@dataclass(frozen=True)
class Task:
    """An inference task: its name in the response logs, input type and system prompt."""

    name: str
    takes: Literal["image", "audio", "text", "bytes"]
    instructions: str = ""


_JSON_ONLY_PROMPT = "Reply with one bare JSON object and nothing else. Its keys:"
_CONFIDENCE_PROMPT = '"confidence", a number from 0 to 1'
_VERDICT_PROMPT = (
    f'{_JSON_ONLY_PROMPT} if there is a danger, "alert" (true), "urgency" (one of '
    f'{", ".join(URGENCIES)}, rising), "hazard" (a short label for the worst one), "evidence" and '
    f'"recommended_action" (one calm, plain sentence each, for the guardian). Otherwise "alert" '
    f'(false) and "status" ("{NO_DANGER}"). Always add {_CONFIDENCE_PROMPT}, lower for unclear input.'
)

DESCRIBE = Task(
    "describe",
    "image",
    "This picture comes from a camera worn by someone whom an assistant helps with meetings, "
    "timekeeping, drinking and exercise, and questions about their surroundings. Report only "
    f'what is visible. {_JSON_ONLY_PROMPT} "objects", a list of one to six things in view, or an empty '
    'one if none is clear; "scene_description", the one short sentence that would help the '
    f'assistant most, or "{NO_VISUAL_CONTEXT}" if nothing would; {_CONFIDENCE_PROMPT}.',
)
TRANSCRIBE = Task("transcribe", "audio")
SUMMARIZE = Task(
    "summarize",
    "text",
    "This transcript comes from a microphone worn by someone whom an assistant helps. A direct "
    "request matters most; after that, alarms and other interruptions, meetings, timekeeping, "
    f'drinking and exercise, and the setting. Add nothing. {_JSON_ONLY_PROMPT} "transcript", the one '
    'short sentence that would help the assistant most; "keywords", a list of two to five; '
    f'{_CONFIDENCE_PROMPT}. If nothing would help, give "{NO_AUDIO_CONTEXT}" and an empty list.',
)
JUDGE_IMAGE = Task(
    "safety",
    "image",
    "This picture comes from a camera worn by a child. Going only by what is visible, is the "
    "child in danger of any kind? Think of traffic, heights, water, fire and heat, sharp things, "
    "choking, electricity, poison, cords, animals, threatening people, unsafe surroundings and "
    "signs of distress. Nearby traffic, water, fire or blades, a fall, choking and an approaching "
    f"stranger are especially urgent. {_VERDICT_PROMPT}",
)
JUDGE_TRANSCRIPT = Task(
    "safety",
    "text",
    "This transcript comes from a microphone worn by a child. Going only by it, and allowing for "
    "noisy play, is the child in danger of any kind? Think of distress, trouble breathing, "
    "crashes, fire, water, traffic, threats, adults urging secrecy, poison, animals and being "
    "left alone. Calls for help, trouble breathing, a crash followed by crying or silence, fire, "
    "threats, and distress near traffic or water are especially urgent. Distress that is repeated "
    "weighs more than a single outburst. Where the words leave you uncertain, say so in your "
    f"evidence instead of guessing. {_VERDICT_PROMPT}",
)
DECIDE = Task(
    "decide",
    "text",
    "You get the current situation of someone who wears an assistant. Judge whether it is worth "
    f'interrupting them. {_JSON_ONLY_PROMPT} "should_act", true or false; "decision", one of '
    f'{", ".join(DECISIONS)}; "action_type", one of {", ".join(ACTION_TYPES)}; "priority", one of '
    f'{", ".join(PRIORITIES)}; {_CONFIDENCE_PROMPT}; "reason", one sentence; "message", what to say.',
)
ANSWER = Task(
    "answer",
    "text",
    "You get a spoken question, what its speaker was seeing, where they were, and when they last "
    f'saw the things they name. Use only that. {_JSON_ONLY_PROMPT} "answer", one or two sentences; '
    f"{_CONFIDENCE_PROMPT}.",
)
TAKE_MINUTES = Task(
    "minutes",
    "text",
    "You get the main keywords of a meeting and, in order, what was heard in it. Add nothing. "
    f'{_JSON_ONLY_PROMPT} "summary", a few sentences; "decisions" and "action_items", lists of sentences.',
)
ANALYSE_BYTES = Task("analyse", "bytes")
