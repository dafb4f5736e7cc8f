"""A minimal model that returns the SHA-256 checksum of a file's content."""

from __future__ import annotations

import hashlib

from senseweave.inference.models import LiveModel, Request


def _compute_checksum(request: Request) -> str:
    if not request.content:
        raise ValueError("There are no bytes to analyse.")
    return hashlib.sha256(request.content).hexdigest()


CHECKSUM_MODEL = LiveModel(lambda: _compute_checksum, concurrency=1)
